"""Report jobs: each reads the eight inputs from ``<source_dir>/<table>.parquet`` and
returns the lazy result DataFrame; the caller decides where to write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.operators.enrich import DIMENSION_KEYS
from pitchload.operators.preview import preview_rows
from pitchload.plans import refresh, report
from pitchload.plans.layout import laid_out_tables, optimize_sources
from pitchload.sources.sinks import listing_many_folders, new_location, replace_table, shared_workspace
from pitchload.sources.tables import FeedTables

REPLICATION_COPIES = 21
PREVIEW_ROWS = 20
# Rows that came on this date or later count as late.
LATE_SINCE = "2025-06-01"
REFRESHED_TABLE = "current_load_report"
# The quarter the per-player slice covers.
SLICE_START, SLICE_END = "2024-01-01", "2024-03-31"


def _tables(spark: SparkSession, source_dir: str) -> FeedTables:
    return FeedTables.from_parquet_dir(spark, source_dir)


def _branch(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    tables = _tables(spark, source_dir)
    used = ("match_calendar",) if name == "external_load_report" else tuple(DIMENSION_KEYS)
    return report.branch(tables, name, report.dimensions(tables, used=used))


def player_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every detail row and every total in one 54-column table without duplicates."""
    return report.player_load_report(_tables(spark, source_dir))


def positioning_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report row per valid tracking row."""
    return _branch(spark, source_dir, "positioning_load")


def wearable_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report row per valid wearable row."""
    return _branch(spark, source_dir, "wearable_load")


def training_session_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per player and team-training session."""
    return _branch(spark, source_dir, "training_session_totals")


def match_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per player and match period."""
    return _branch(spark, source_dir, "match_totals")


def friendly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per player and friendly-match period."""
    return _branch(spark, source_dir, "friendly_totals")


def exercise_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per player and training exercise, rebuilt from its parts."""
    return _branch(spark, source_dir, "exercise_totals")


def external_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """External load records in report form with calendar match offsets."""
    return _branch(spark, source_dir, "external_load_report")


def union_distinct_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two detail branches as one set of rows."""
    return report.union_detail_branches(_tables(spark, source_dir))


def report_branch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each branch on its own and of the deduplicated report."""
    return report.branch_counts(_tables(spark, source_dir))


def preview_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 report rows ordered by all 54 columns."""
    return preview_rows(player_load_report(spark, source_dir), PREVIEW_ROWS)


def player_load_report_replicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report over fact tables replicated 21 times; totals grow, detail rows do not."""
    return report.player_load_report(report.replicated_tables(_tables(spark, source_dir), REPLICATION_COPIES), many_copies=True)


def player_load_report_from_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report computed from player-partitioned, time-clustered copies of the facts."""
    tables = _tables(spark, source_dir)
    copies = optimize_sources(spark, tables, new_location(shared_workspace(spark), "layout"))
    return report.player_load_report(laid_out_tables(tables, copies))


def publish_from_tables(spark: SparkSession, names: dict[str, str], target: str) -> DataFrame:
    """Compute the report from catalog tables, given by input name, and store it as table
    ``target``, replacing an earlier one. The inputs are only read; a name that is no table
    is an error."""
    with listing_many_folders(spark):  # folders of catalog tables are listed when the report is written
        found = report.player_load_report(FeedTables.from_catalog(spark, names))
        return replace_table(spark, found, target, new_location(shared_workspace(spark), "report"))


def publish_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the inputs as catalog tables, facts laid out by player and time, and publish the
    report computed from them."""
    tables, base = _tables(spark, source_dir), new_location(shared_workspace(spark), "published")
    optimize_sources(spark, tables, base, prefix="club_")
    for name in DIMENSION_KEYS:
        replace_table(spark, getattr(tables, name), f"club_{name}", base)
    return publish_from_tables(spark, {name: f"club_{name}" for name, _ in tables.items()}, "club_load_report")


def refresh_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the report of the rows that came before June 2025, bring it up to date with those
    that came later, and list the report rows that this removed or added."""
    tables, base = _tables(spark, source_dir), new_location(shared_workspace(spark), "refreshed")
    early, late = refresh.split_by_arrival(tables, LATE_SINCE)
    refresh.store_report(spark, report.player_load_report(early), REFRESHED_TABLE, base)
    return refresh.refresh_report(spark, REFRESHED_TABLE, tables, late, base)


def busiest_player(tables: FeedTables) -> int | None:
    """The player with the most wearable rows (ties: smallest id). One grouped
    aggregate; only its top row reaches the driver."""
    top = (tables.wearable_periods.filter(F.col("player_id").isNotNull())
           .groupBy("player_id").count()
           .orderBy(F.col("count").desc(), F.col("player_id").asc()).limit(1).collect())
    return int(top[0]["player_id"]) if top else None


def player_report_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows of the busiest player for the first quarter of 2024, read from the
    player-partitioned copies: only that player's folders are scanned."""
    tables = _tables(spark, source_dir)
    copies = optimize_sources(spark, tables, new_location(shared_workspace(spark), "layout"))
    return report.player_slice(laid_out_tables(tables, copies), busiest_player(tables), SLICE_START, SLICE_END)
