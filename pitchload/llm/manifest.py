"""A manifest that proves what a table holds: hash trees kept as append logs.

Every row is a leaf. The leaves of one part of the table (say, a source) form a tree in which
up to 16 consecutive nodes have one parent, and the roots of all parts form a tree of the same
kind, whose root stands for the whole table.

A tree is stored as a log of its nodes in the order of their completion: a parent follows its
last child. Builders each take an aligned stretch of 4,096 nodes, so what they write is one
unbroken stretch of the log. How many nodes complete before a given one follows from the sizes
of subtrees alone, so the siblings that a proof needs are read at computed positions.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitchload.llm.storage import stored, table

# One parent has 2^4 children; a builder adds three levels to 2^12 nodes.
CHILD_BITS, BUILDER_LEVELS = 4, 3
BUILDER_BITS = CHILD_BITS * BUILDER_LEVELS
LOG = "tree string, leaves long, level int, node long, digests array<string>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes and a colon; null is '-'."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parent_digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def nodes_on(level, leaves):
    """How many nodes a level has, leaves being level 0."""
    return -(-leaves >> CHILD_BITS * level)


def log_position(level, node, leaves):
    """Where a node stands in the log of its tree: all nodes up to its own level that end with
    it or before it come first, and of the levels above those that end before it begins."""
    first = node << CHILD_BITS * level
    end = np.minimum(first + (1 << CHILD_BITS * level), leaves)
    return sum(np.where(above <= level, nodes_on(above, end), first >> CHILD_BITS * above) for above in range(15)) - 1


@F.pandas_udf(LongType())
def log_position_of(level: pd.Series, node: pd.Series, leaves: pd.Series) -> pd.Series:
    return pd.Series(log_position(level.to_numpy(np.int64), node.to_numpy(np.int64), leaves.to_numpy(np.int64)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` in the given order (``node``, from 0) and count them
    (``leaves``). Rows are sorted by range, so a large tree spreads over many tasks."""
    keys = ["tree", *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("slot", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("slot", 33).alias("task")  # the upper bits name the task that wrote the row
    runs = placed.groupBy("tree", task).agg(F.min("slot").alias("first"), F.count("*").alias("size"))
    in_tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", F.sum("size").over(in_tree).alias("leaves"),
                       (F.sum("size").over(in_tree.orderBy("task")) - F.col("size") - F.col("first")).alias("shift"))
    return placed.withColumn("task", task).join(runs, ["tree", "task"]).withColumn("node", F.col("slot") + F.col("shift")).drop("slot", "shift", "task")


def levels_above(digests: list[str], level: int, leaves: int) -> list[list[str]]:
    """The given nodes and up to three levels of parents, as far as the tree goes."""
    levels = [digests]
    while len(levels) <= BUILDER_LEVELS and nodes_on(level + len(levels) - 1, leaves) > 1:
        below = levels[-1]
        levels.append([parent_digest(below[i:i + 16]) for i in range(0, len(below), 16)])
    return levels


def build_leaves(stretch: pd.DataFrame) -> pd.DataFrame:
    """The unbroken part of the log that an aligned stretch of leaves gives."""
    stretch = stretch.sort_values("node")
    first, leaves = int(stretch["node"].iloc[0]), int(stretch["leaves"].iloc[0])
    levels = levels_above(stretch["digest"].tolist(), 0, leaves)
    log = np.empty(sum(map(len, levels)), object)
    for level, digests in enumerate(levels):
        nodes = (first >> CHILD_BITS * level) + np.arange(len(digests))
        log[log_position(level, nodes, leaves) - log_position(0, first, leaves)] = digests
    return pd.DataFrame({"tree": stretch["tree"].iloc[:1], "leaves": leaves, "level": 0, "node": first, "digests": [log.tolist()]})


def build_parents(stretch: pd.DataFrame) -> pd.DataFrame:
    """Parents of nodes that earlier builders completed, each on its own in the log."""
    stretch = stretch.sort_values("node")
    first, leaves, base = (int(stretch[c].iloc[0]) for c in ("node", "leaves", "level"))
    rows = [(stretch["tree"].iloc[0], leaves, base + up, (first >> CHILD_BITS * up) + i, [digest])
            for up, digests in enumerate(levels_above(stretch["digest"].tolist(), base, leaves)) if up for i, digest in enumerate(digests)]
    return pd.DataFrame(rows, columns=["tree", "leaves", "level", "node", "digests"])


def append_log(leaves: DataFrame) -> DataFrame:
    """Build the trees over numbered leaves (``tree``, ``leaves``, ``node``, ``digest``). Each row
    of the result holds consecutive nodes of a tree's log, beginning at ``position``."""
    stretch = F.shiftright("node", BUILDER_BITS)
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    log = part = stored(leaves.select("tree", "leaves", "node", "digest").groupBy("tree", stretch).applyInPandas(build_leaves, LOG), "manifest-log")
    tops, level = part.withColumn("node", stretch), BUILDER_LEVELS
    while nodes_on(level, most) > 1:
        below = tops.filter(F.col("leaves") > F.lit(1 << CHILD_BITS * level)).select(
            "tree", "leaves", F.lit(level).alias("level"), "node", F.element_at("digests", -1).alias("digest"))
        part = stored(below.groupBy("tree", stretch).applyInPandas(build_parents, LOG), "manifest-log")
        log, level = log.unionAll(part), level + BUILDER_LEVELS
        tops = part.filter(F.col("level") == level)
    return log.withColumn("position", log_position_of("level", "node", "leaves"))


def roots(log: DataFrame) -> DataFrame:
    """The last node of each tree's log."""
    return log.groupBy("tree").agg(F.max_by(F.element_at("digests", -1), F.col("position") + F.size("digests")).alias("root"))


def paths(nodes: DataFrame, log: DataFrame, level: int) -> DataFrame:
    """For each node (``tree``, ``leaves``, ``node``) of one level, the runs of siblings up to the
    root: ``path`` lists them level by level, with ``own`` marking the node's own place."""
    levels = [F.struct(F.lit(k).alias("up"), F.lit(k + level).alias("level"), F.lit(1 << CHILD_BITS * (k + level)).cast("long").alias("width")) for k in range(15 - level)]
    steps = (nodes.select("tree", "leaves", "node", F.inline(F.array(*levels))).filter("leaves > width")
             .withColumn("at", F.expr(f"shiftright(node, up * {CHILD_BITS})"))
             .withColumn("sibling", F.explode(F.expr("sequence(at - at % 16, least(at - at % 16 + 15, (leaves + width - 1) div width - 1))"))))
    wanted = steps.select("tree", "node", "level", "sibling", (F.col("sibling") == F.col("at")).alias("own"), log_position_of("level", "sibling", "leaves").alias("position"))
    found = wanted.join(log.select("tree", "position", "digest"), ["tree", "position"])
    return found.groupBy("tree", "node").agg(F.array_sort(F.collect_list(F.struct("level", "sibling", "own", "digest"))).alias("path"))


def fold(digest: str, runs: list[tuple[int, list[str]]]) -> str:
    """The root that a leaf leads to, given its place in each run and the run's digests."""
    for place, run in runs:
        digest = parent_digest([*run[:place], digest, *run[place + 1:]])
    return digest


def runs_of(path) -> list[tuple[int, list[str]]]:
    """Each level's run of a path, with the node's own place in it."""
    levels = [list(run) for _, run in groupby(path, key=lambda step: step["level"])]
    return [([step["own"] for step in run].index(True), [step["digest"] for step in run]) for run in levels]


def check(claims: pd.DataFrame, stretch: pd.DataFrame) -> pd.DataFrame:
    """Fold each claimed leaf of a stretch with the siblings that the log holds."""
    log, first, leaves = stretch["digests"].iloc[0], int(stretch["node"].iloc[0]), int(stretch["leaves"].iloc[0])
    above = [*runs_of(stretch["path"].iloc[0]), *runs_of(stretch["tree_path"].iloc[0])]
    size, level, own = min(leaves - first, 1 << BUILDER_BITS), 0, []
    while level < BUILDER_LEVELS and nodes_on(level, leaves) > 1:
        nodes = (first >> CHILD_BITS * level) + np.arange(nodes_on(level, size))
        own.append([log[i] for i in log_position(level, nodes, leaves) - log_position(0, first, leaves)])
        level += 1
    proofs, folded = [], []
    for node, claimed in zip((claims["node"] - first).tolist(), claims["claimed"].tolist()):
        runs = []
        for level, digests in enumerate(own):
            at = node >> CHILD_BITS * level
            runs.append((at % 16, digests[at - at % 16:at - at % 16 + 16]))
        runs += above
        proofs.append(parent_digest([d for place, run in runs for d in (*run[:place], *run[place + 1:])]))
        folded.append(fold(claimed, runs))
    return claims.assign(subroot=stretch["subroot"].iloc[0], root=stretch["root"].iloc[0], proof_sha256=proofs, folded_root=folded)[
        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]]


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the manifest of leaves (``doc_id``, ``source``, ``leaf``) and check against it what
    each row is ``claimed`` to hold: a leaf digest, equal to ``leaf`` where nothing changed.

    Leaves of a source ascend by id, those without one first; rows with one id ascend by digest.
    Rows without a source form a part of their own, which comes first. Other columns are
    ignored. An empty table has no root and gives an empty result.
    """
    # A letter before each source keeps their order and tells no source from an empty name.
    own = leaves.select("doc_id", "leaf", "claimed", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"))
    own = numbered(own, ["doc_id", "leaf"])
    log = append_log(own.withColumnRenamed("leaf", "digest"))
    subroots = roots(log).withColumnRenamed("root", "subroot")
    parts = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("subroot").alias("digest")), ["part"])
    part_log = append_log(parts)
    single = part_log.select("tree", "position", F.posexplode("digests").alias("at", "digest")).withColumn("position", F.col("position") + F.col("at"))
    tree_paths = paths(parts, single, 0).select("node", F.col("path").alias("tree_path"))
    tops = log.select("tree", (F.col("position") + F.size("digests") - 1).alias("position"), F.element_at("digests", -1).alias("digest"))
    stretch = F.shiftright("node", BUILDER_BITS).alias("stretch")
    stretches = log.filter("level = 0")
    upper = paths(stretches.filter(F.col("leaves") > F.lit(1 << BUILDER_BITS)).select("tree", "leaves", stretch.alias("node")), tops, BUILDER_LEVELS)
    named = parts.join(tree_paths, "node", "left").select(F.col("part").alias("tree"), F.col("digest").alias("subroot"), "tree_path").crossJoin(F.broadcast(roots(part_log).select("root")))
    none = F.array().cast("array<struct<level:int,sibling:bigint,own:boolean,digest:string>>")
    stretches = (stretches.withColumn("stretch", stretch).join(upper.withColumnRenamed("node", "stretch"), ["tree", "stretch"], "left").join(named, "tree")
                 .withColumns({"path": F.coalesce("path", none), "tree_path": F.coalesce("tree_path", none)}))
    return (own.withColumn("stretch", stretch).groupBy("tree", "stretch").cogroup(stretches.groupBy("tree", "stretch"))
            .applyInPandas(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which the text of one document in
    five, chosen by its id, has lost its capital letters."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    leaf = leaf_digest(*columns, F.col("text"))
    docs = table(spark, folder, "documents").select("doc_id", "source", leaf.alias("leaf"), F.when(changed, leaf_digest(*columns, lower)).alias("claimed"))
    return manifest(docs.withColumn("claimed", F.coalesce("claimed", "leaf")))
