"""Mixing sources to target weights by balanced sampling.

Each document should occur ``target / size`` times of its source on average. The whole part
of that is taken outright. The fraction is an inclusion probability, and the cube method
moves these probabilities to 0 or 1 along directions that change neither the number of
documents nor the number of words. Long documents go first, each against all shorter ones
together; if these cannot keep both numbers, only the words are kept. That is done for
blocks of documents side by side; each block leaves two or three short ones undecided,
which are gathered and moved on until one block is left for each source. What remains there
is landed with the least error in words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchload.llm.storage import keyed, stored, table
from pitchload.llm.text import SPACE_CLASS

BLOCK_ROWS = 20_000
#: A document with more than this share of a block's words is long.
LONG = 0.001
NEAR = 1e-9
UNITS = "source string, id long, size long, copies long, chance double, part long, blocks long"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE_CLASS + "+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3) -> DataFrame:
    """Target of each source: its share by weight of the total of all sizes, at most
    ``most_copies`` times its own size. The weights repeat over the sources in order, null
    last. What a source cannot take goes to the others by weight.

    Ordered by how little of its share a source can take, the full ones come first; the
    first that is not full tells the share of all others. There is one row for each source.
    """
    rank = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(rank) - 1) % len(weights) + 1)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    fullness = Window.orderBy("relative", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    found = (per_source.withColumn("weight", share).withColumn("most", F.col("source_size") * float(most_copies))
             .withColumn("relative", F.col("most") / F.col("weight"))
             .withColumn("left", F.sum("source_size").over(everything) - F.sum("most").over(fullness) + F.col("most"))
             .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(fullness) + F.col("weight"))
             .withColumn("level", F.col("left") / F.col("open")))
    level = F.min(F.when(F.col("relative") > F.col("level"), F.struct("relative", "level"))).over(everything)["level"]
    return found.select("source", "source_size", "documents",
                        F.least("most", F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def reach(chance: np.ndarray, way: np.ndarray) -> tuple[float, float]:
    """How far probabilities can go along a direction, and how far against it."""
    moving = way != 0
    chance, way = chance[moving], way[moving]
    up, down = (1 - chance) / np.abs(way), chance / np.abs(way)
    return np.where(way > 0, up, down).min(initial=np.inf), np.where(way > 0, down, up).min(initial=np.inf)


def settle_long(chance: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move the probabilities of long documents to 0 or 1, the longest first, and spread the
    difference over those of all shorter ones. Among three documents a long one would hardly
    move, and be left over. If the shorter ones can make up for only one outcome, that is taken."""
    state = chance.copy()
    order = np.argsort(-sizes, kind="stable")
    for k, own in enumerate(order[:np.count_nonzero(sizes > LONG * sizes.sum())]):
        while NEAR < state[own] < 1 - NEAR:
            rest = order[k + 1:]
            rest = rest[(state[rest] > NEAR) & (state[rest] < 1 - NEAR) & (sizes[rest] > 0)]
            if not len(rest):
                break
            now, size, most = state[rest], sizes[rest], (1 - state[own], state[own])
            room = np.minimum(now, 1 - now)
            count, words, squares = room.sum(), room @ size, room @ size**2
            spread = count * squares - words**2
            way = room * (sizes[own] * words - squares + (words - sizes[own] * count) * size) / spread if spread > NEAR * count * squares else None
            if way is None or any(far < need for far, need in zip(reach(now, way), most)):
                way = room * (-sizes[own] / words)
            far = reach(now, way)
            up, down = np.minimum(far, most)
            fits = far[0] >= most[0], far[1] >= most[1]
            step = up if (fits[0] if fits[0] != fits[1] else rng.random() * (up + down) < down) else -down
            state[rest] = now + step * way
            state[own] += step
            state[state < NEAR], state[state > 1 - NEAR] = 0, 1
    return state


def move(chance: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 until no direction is left that keeps both their sum
    and the expected total size. Three units always have one: the null space of the two sums."""
    state, sizes, draws = chance.tolist(), sizes.tolist(), rng.random(len(chance)).tolist()
    live: list[int] = []
    for k in itertools.chain(range(len(state)), itertools.repeat(-1)):
        if k >= 0:
            if NEAR < state[k] < 1 - NEAR:
                live.append(k)
            if len(live) < 3:
                continue
        while len(live) >= 3 or (k < 0 and len(live) == 2 and sizes[live[0]] == sizes[live[1]]):
            a, b, c = (sizes[i] for i in (*live, live[0])[:3])
            way = (c - b, a - c, b - a) if len(live) == 3 and not a == b == c else (1, -1, 0)
            up = min((1 - state[i]) / w if w > 0 else state[i] / -w for i, w in zip(live, way) if w)
            down = min(state[i] / w if w > 0 else (1 - state[i]) / -w for i, w in zip(live, way) if w)
            step = up if draws[live[0]] * (up + down) < down else -down
            draws[live[0]] = (draws[live[0]] * 997 + 0.618) % 1
            for i, w in zip(live, way):
                moved = state[i] + step * w
                state[i] = 0.0 if moved < NEAR else 1.0 if moved > 1 - NEAR else moved
            live = [i for i in live if 0 < state[i] < 1]
        if k < 0:
            return np.array(state)


def land(chance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last two or three so that the total size changes least."""
    found = chance.round(12)
    left = np.flatnonzero((found > 0) & (found < 1))
    wanted = float(found[left] @ sizes[left])
    found[left] = min(itertools.product((0.0, 1.0), repeat=len(left)), key=lambda x: (abs(float(np.dot(x, sizes[left])) - wanted), x))
    return found


def balanced(units: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Decide all fractions. ``blocks`` is the number of blocks of the largest source; each
    row names that of its own, so that small sources stay whole."""
    settled = None
    while True:
        last = blocks <= 1

        def flight(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["part", "id", "size"], kind="stable", ignore_index=True)
            rng = np.random.default_rng([seed, len(block), int(block["part"].iloc[0]) & 0xFFFFFFFF])
            sizes = block["size"].to_numpy(float)
            chance = move(settle_long(block["chance"].to_numpy(), sizes, rng), sizes, rng)
            left = block["blocks"] * 3 // BLOCK_ROWS
            return block.drop(columns="block").assign(chance=land(chance, sizes) if block["blocks"].iloc[0] <= 1 else chance, blocks=left)

        moved = units.withColumn("block", F.pmod("part", F.greatest("blocks", F.lit(1)))).groupBy("source", "block").applyInPandas(flight, UNITS)
        moved = moved if last else stored(moved, "mix")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = moved.filter(~undecided)
        settled = done if settled is None else settled.unionAll(done)
        if last:
            return settled
        units, blocks = moved.filter(undecided), 3 * blocks // BLOCK_ROWS


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, for columns ``source``, ``id`` and ``size``.

    Returns these with ``source_size``, ``target`` and ``copies``. Reruns agree, whatever
    the partitions. Repeated rows count one by one and may get different copies; null ids
    and sources are values like others; an empty table gives an empty one.
    """
    docs = docs.select("source", F.col("id").cast("long").alias("id"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    targets = stored(source_targets(docs, weights, most_copies), "targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most_copies)))
    named = targets.withColumnRenamed("source", "of_source")
    same = F.col("source").eqNullSafe(F.col("of_source"))
    whole = F.floor(F.col("rate") + NEAR)
    units = (docs.join(named, same).withColumn("rate", rate)
             .select("source", "id", "size", whole.alias("copies"), F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("chance"),
                     F.xxhash64("id", F.lit(seed)).alias("part"), (1 + F.floor(F.col("documents") / BLOCK_ROWS)).alias("blocks")))
    decided = balanced(units, 1 + largest // BLOCK_ROWS, seed)
    return decided.join(named, same).select("source", "id", "size", "source_size", "target", (F.col("copies") + F.col("chance").cast("long")).alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    return docs.select("source", F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each row as often as it is taken. Of rows that are equal
    throughout, one stands for all and is taken as often as they are together."""
    own = keyed(docs)
    taken = (mix_sources(own.select("row.source", F.col("row_key").alias("id"), word_count(F.col("row.text")).alias("size")))
             .groupBy(F.col("id").alias("row_key")).agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0"))
    rows = own.dropDuplicates(["row_key", "row_check"]).join(taken, "row_key")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of sources with weights 1, 2 and 3 takes."""
    found = mix_sources(sized(table(spark, folder, "documents")))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
