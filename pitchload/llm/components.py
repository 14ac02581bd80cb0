"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchload.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Map every ``node`` of the links (``a``, ``b``) to the smallest node it can reach, ``root``.

    Links are turned into stars: every node hands its larger neighbours, then its smaller
    ones, to the smallest node around it, until nothing changes. Sums are combined before
    they are shuffled, and adaptive execution splits the joins of a node with very many links.
    """
    def around(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = (both.join(around(both), "a").filter("b > a")
                   .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        inward = outward.join(around(outward), "a")
        edges = stored(inward.select("a", F.col("least").alias("b")).unionAll(inward.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .filter("a > b").distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
