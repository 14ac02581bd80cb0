"""Aggregations of the report. All are plain ``groupBy().agg()`` so Spark aggregates
partially on the map side before the shuffle; a hot key therefore ships one partial
row per task, not its rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchload.functions.metrics import relative_hr
from pitchload.operators.measures import summed_measures, with_wearable_measures


def sum_load(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 24 summed load measures per group of wearable rows (raw feed columns in)."""
    return with_wearable_measures(df).groupBy(*keys).agg(*summed_measures())


def peak_load(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Peak heart rate and speed and the worst quality flags per group."""
    return df.groupBy(*keys).agg(
        F.max("max_hr").alias("max_hr"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        F.max("exclude_flag").alias("position_error"),
        F.max("exclude_hr").alias("hr_error"),
    )


def mean_heart_rate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of the periods' mean heart rates per group, not weighted by duration."""
    return df.groupBy(*keys).agg(F.avg("mean_hr").alias("mean_hr"))


def group_relative_hr(df: DataFrame, players: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group maximum and mean of the periods' *maximum* heart rates as percentages of
    the personal maximum; groups of unknown players are dropped."""
    peaks = df.groupBy(*keys).agg(F.max("max_hr").alias("_peak"), F.avg("max_hr").alias("_mean_peak"))
    joined = peaks.join(players.select("player_id", "personal_max_hr"), on="player_id", how="inner")
    return joined.select(
        *keys,
        relative_hr(F.col("_peak"), F.col("personal_max_hr")).alias("relative_max_hr"),
        relative_hr(F.col("_mean_peak"), F.col("personal_max_hr")).alias("relative_mean_hr"),
    )


def audit_row_counts(tables: Sequence[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """One labelled row count per table, all computed in a single Spark job."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
              for name, df in tables]
    return reduce(DataFrame.unionByName, counts)
