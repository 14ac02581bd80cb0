"""Numbering the rows of each group without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, by: str, order: Sequence[str], location: str) -> DataFrame:
    """Add ``row_in_group``, counted from 0 in the given order, and ``rows_in_group``. NULL is a
    group like any other.

    Rows are sorted by range, so a large group spreads over many tasks, and stored at
    ``location``, so that their places hold whichever task reads them. What each task has of
    each group is then added up.
    """
    keys = [by, *order]
    slot, task = F.monotonically_increasing_id(), F.shiftright("slot", 33)  # the upper bits name the task that wrote a row
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("slot", slot).write.mode("errorifexists").parquet(location)
    placed = df.sparkSession.read.parquet(location)
    runs = placed.groupBy(F.col(by).alias("group"), task.alias("task")).agg(F.min("slot").alias("first"), F.count("*").alias("size"))
    in_group = Window.partitionBy("group")
    runs = runs.select("group", "task", F.sum("size").over(in_group).alias("rows_in_group"),
                       (F.sum("size").over(in_group.orderBy("task")) - F.col("size") - F.col("first")).alias("shift"))
    found = placed.join(runs, placed[by].eqNullSafe(runs["group"]) & (task == runs["task"]))
    return found.withColumn("row_in_group", F.col("slot") + F.col("shift")).select(*df.columns, "row_in_group", "rows_in_group")
