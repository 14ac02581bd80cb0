"""Load-monitoring jobs over the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchload.plans import monitoring
from pitchload.sources.tables import FeedTables


def weekly_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's summed detail load and session counts per ISO week."""
    return monitoring.weekly_load_summary(FeedTables.from_parquet_dir(spark, source_dir))


def acute_chronic_load_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily check for load spikes: distance of the last 7 days over the last 28."""
    return monitoring.acute_chronic_load_ratio(FeedTables.from_parquet_dir(spark, source_dir))


def smoothed_load_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily check for load spikes in which older sessions fade out."""
    return monitoring.smoothed_load_ratio(FeedTables.from_parquet_dir(spark, source_dir))


def weekly_training_strain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly monotony and strain per player."""
    return monitoring.weekly_training_strain(FeedTables.from_parquet_dir(spark, source_dir))


def match_day_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """A team's average load by days before its next match."""
    return monitoring.match_day_load_profile(FeedTables.from_parquet_dir(spark, source_dir))


def rejected_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row that the report leaves out, with the reasons."""
    return monitoring.rejected_feed_rows(FeedTables.from_parquet_dir(spark, source_dir))
