"""Preparing the source tables: cleaning two feeds, replicating the facts for the
scaling experiment and auditing row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.operators.aggregates import audit_row_counts
from pitchload.operators.columns import drop_unsafe_columns, normalize_headers
from pitchload.operators.setops import replicate_rows, spread_for_copies
from pitchload.schemas import FACT_TABLES
from pitchload.sources.sinks import replace_table
from pitchload.sources.tables import FeedTables

# The wearable export's average heart-rate load column, which the cleaning drops.
DROPPED_WEARABLE_COLUMNS = ("heart_rate_load_average",)
SCALE_COPIES = 21


def clean_wearable_feed(wearable: DataFrame) -> DataFrame:
    """The wearable feed without unsafe-named columns and its average heart-rate load."""
    return drop_unsafe_columns(wearable).drop(*DROPPED_WEARABLE_COLUMNS)


def clean_external_feed(external: DataFrame) -> DataFrame:
    """The external load list with spreadsheet headers as plain names, values kept."""
    return normalize_headers(drop_unsafe_columns(external))


def cleaned_sources(tables: FeedTables) -> dict[str, DataFrame]:
    """Fact table name -> its cleaned source, in fact-table order."""
    cleaned = {name: getattr(tables, name) for name in FACT_TABLES}
    cleaned["wearable_periods"] = clean_wearable_feed(tables.wearable_periods)
    cleaned["external_load"] = clean_external_feed(tables.external_load)
    return cleaned


def scale_sources(spark: SparkSession, tables: FeedTables, base: str, copies: int = SCALE_COPIES,
                  prefix: str = "scaled_") -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the cleaned feeds and every fact table replicated ``copies`` times.

    Each table is stored with :func:`replace_table` (reruns replace, never append)
    and the replicas are built from the stored cleaned feeds; dimensions are left as
    they are. Returns the stored tables and one row count per
    table and stage ('source' = cleaned input, 'scaled' = stored replicated table),
    all counted in a single job.
    """
    cleaned = cleaned_sources(tables)
    cleaned["wearable_periods"] = replace_table(spark, cleaned["wearable_periods"], "clean_wearable_periods", base)
    cleaned["external_load"] = replace_table(spark, cleaned["external_load"], "clean_external_load", base)
    stored = {name: replace_table(spark, replicate_rows(spread_for_copies(df, copies), copies), f"{prefix}{name}", base)
              for name, df in cleaned.items()}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "row_count")
              for name in FACT_TABLES
              for stage, df in (("source", cleaned[name]), ("scaled", stored[name]))]
    return stored, reduce(DataFrame.unionByName, counts)


def source_row_counts(tables: FeedTables) -> DataFrame:
    """One stored-row count per input table, repeats counted each time."""
    return audit_row_counts(tables.items())
