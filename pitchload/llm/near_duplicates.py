"""Grouping near-duplicate texts by SimHash fingerprints.

Texts with one fingerprint are collapsed first. For the others, fingerprints that differ in
few bits agree in all bits of some blocks, so pairs are only looked for among those that do.
There, a table of distances to fixed pivots discards most pairs: if two fingerprints differ
in d bits, their distances to any pivot differ by d at most. The survivors are compared bit
by bit. Only links that join two groups are kept, so a large group gives few.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.components import components
from pitchload.llm.storage import keyed, stored, table

PIVOTS = np.random.default_rng(7).integers(0, 2**64, 8, dtype=np.uint64)
CELL_ROWS = 100_000
#: Fingerprints that share a key are compared in parts of about this size.
PART_ROWS = 16_384


def fingerprint(text: str, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included."""
    words = text.encode().lower().split()  # bytes: only A-Z become lower case
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(ends, ends[size:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 4096):
        part = np.unpackbits(hashes[first:first + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", prints(F.coalesce("text", F.lit(""))).alias("print"))


def block_masks(count: int, bits: int) -> list[int]:
    """Masks that each cover some of the blocks into which 64 bits are cut, such that two
    fingerprints differing in ``bits`` bits agree under at least one. More fingerprints get
    more blocks, so that few agree by chance; the pairs found are the same."""
    blocks = bits + 2 + (count > 2**24) + (count > 2**30)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - bits)]


def joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give all nodes that the links join the least label among them."""
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, labels[left], low)
        np.minimum.at(labels, labels[right], low)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def near_pairs(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one key that differ in ``bits`` bits at most: enough to
    join all that belong together, not every pair."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    distance = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    labels, step, live = np.arange(len(prints)), 1, np.arange(len(prints))
    while True:
        live = live[live + step < len(prints)]
        live = live[keys[live] == keys[live + step]]  # a key's rows stand together
        if not len(live):
            return prints, prints[labels]
        left = live[labels[live] != labels[live + step]]
        right = left + step
        close = np.abs(distance[left] - distance[right]).max(axis=1, initial=0) <= bits
        left, right = left[close], right[close]
        close = np.bitwise_count(prints[left] ^ prints[right]) <= bits
        if close.any():
            labels = joined(labels, left[close], right[close])
        step += 1


def large_keys(keyed: DataFrame) -> DataFrame:
    """Keys that too many rows share to be compared in one task: ``key``, ``rows`` and ``parts``."""
    parts = (1 + F.floor(F.col("rows") / PART_ROWS)).alias("parts")
    return keyed.groupBy("key").agg(F.count("*").alias("rows")).select("key", "rows", parts).filter("parts > 1")


def meeting_units(keyed: DataFrame, large: DataFrame) -> DataFrame:
    """``print`` and ``unit``: any two fingerprints of one key share a unit. The rows of a large
    key are cut into parts, and each two of them meet in one unit."""
    found = (keyed.join(large.drop("rows"), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
             .withColumn("part", F.pmod(F.xxhash64("print", F.lit(3)), "parts"))
             .withColumn("other", F.explode(F.expr("filter(sequence(0L, parts - 1), x -> parts = 1 OR x <> part)"))))
    return found.select("print", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("unit"))


def group_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Fingerprint every row and name its group: ``doc_id``, ``print`` and ``component_id``,
    the smallest id that links of at most ``bits`` differing bits reach.

    A null or wordless text has fingerprint zero and links like any other. A null id belongs
    to its group but never names it, unless the group has no other. Repeated rows fall into
    one group. Other columns are ignored; an empty table gives an empty one.
    """
    prints = stored(with_fingerprints(docs, shingle), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    count = classes.count()
    masks = block_masks(count, bits)
    keyed = classes.select("print", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for i, m in enumerate(masks)))).alias("key"))

    large = stored(large_keys(keyed), "large-keys")
    repeated = large.agg(F.sum(F.col("rows") * (F.col("parts") - 2))).first()[0] or 0
    cells = 1 + (count * len(masks) + repeated) // CELL_ROWS

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = near_pairs(cell["unit"].to_numpy(), cell["print"].to_numpy(np.int64).view(np.uint64), bits)
        new = left != right
        return pd.DataFrame({"a": left[new].view(np.int64), "b": right[new].view(np.int64)})

    links = meeting_units(keyed, large).groupBy(F.pmod("unit", F.lit(cells)).alias("cell")).applyInPandas(link, "a long, b long")
    rooted = (classes.join(components(links), F.col("print") == F.col("node"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that with the
    smallest id, one without an id only if the group has no other. Among rows with one id a
    hash of the row decides, and of rows that are equal throughout one stays."""
    own = keyed(docs)
    groups = group_near_duplicates(own.select(F.col("row_key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(own.select("row_key", "row.doc_id").distinct(), "row_key").groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return own.join(kept, "row_key", "left_semi").dropDuplicates(["row_key", "row_check"]).select("row.*")
