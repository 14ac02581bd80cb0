"""Keeping a stored load report up to date when late rows arrive.

Every report row takes its player and date from its own source rows, and every total, daily
heart rate and mean answer is per player and date. A late row can therefore only change the
report of its own player-day. The report is stored by month; an update computes the player-days
that got late rows anew, writes the months that hold them, and leaves all others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.operators.windows import DAY_KEYS
from pitchload.plans.report import player_load_report
from pitchload.schemas import FACT_TABLES, REPORT
from pitchload.settings import DEFAULT_SETTINGS, ReportSettings
from pitchload.sources.sinks import new_location, publish_table, write_parquet
from pitchload.sources.tables import FeedTables

# Fact table -> when a row of it arrived.
ARRIVED = {"positioning": "recorded_at", "wearable_periods": "loaded_at", "external_load": "entered_at",
           "rpe_answers": "answered_at", "readiness_answers": "answered_at"}
MONTH = "report_month"
# Decimal places within which two sums of the same rows agree, whatever their order.
PLACES = 6


def split_by_arrival(tables: FeedTables, since: str) -> tuple[FeedTables, FeedTables]:
    """The rows that arrived before a date, and those that came on it or later."""
    late = {name: F.col(column) >= F.lit(since).cast("timestamp_ntz") for name, column in ARRIVED.items()}
    return tuple(tables.with_tables(**{name: getattr(tables, name).filter(wanted(x)) for name, x in late.items()})
                 for wanted in (lambda x: ~F.coalesce(x, F.lit(False)), lambda x: x))


def with_month(report: DataFrame) -> DataFrame:
    """Report rows with the month they are stored under; ``none`` without a date."""
    return report.withColumn(MONTH, F.coalesce(F.date_format("session_date", "yyyy-MM"), F.lit("none")))


def store_report(spark: SparkSession, report: DataFrame, name: str, base: str) -> DataFrame:
    """Store a whole report by month as table ``name``."""
    rows, location = with_month(report), new_location(base, name)
    write_parquet(rows, location, [MONTH])
    return publish_table(spark, name, location, rows.schema, [MONTH])


def only_days(df: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given player-days, or with ``left_anti`` all others."""
    other = days.select(*(F.col(c).alias(f"late_{c}") for c in DAY_KEYS))
    return df.join(other, reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"late_{c}")) for c in DAY_KEYS)), how)


def row_identity(df: DataFrame) -> DataFrame:
    """Add two hashes of each report row that ignore rounding."""
    values = [F.round(f.name, PLACES) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name) for f in REPORT.fields]
    known = [F.col(c).isNull() for c in REPORT.fieldNames()]  # nulls do not enter a hash, so their places do
    return df.withColumns({"row_a": F.xxhash64(*values, *known), "row_b": F.xxhash64(F.lit(1), *values, *known)})


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two reports holds, as ``removed`` or ``added``."""
    old, new, key = row_identity(old), row_identity(new), ["row_a", "row_b"]
    only = lambda left, right, change: left.join(right.select(*key), key, "left_anti").select(F.lit(change).alias("change"), *REPORT.fieldNames())
    return only(old, new, "removed").unionAll(only(new, old, "added"))


def refresh_report(spark: SparkSession, name: str, tables: FeedTables, late: FeedTables, base: str,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the stored report ``name`` up to date with ``tables``, which hold the ``late`` rows
    too, and return what changed.

    Months with late rows are written to new folders, and the table then reads them from there.
    A run that fails before leaves the stored report as it was; one that fails between months
    can be repeated with the same rows.
    """
    folder = new_location(base, name)
    write_parquet(reduce(DataFrame.unionAll, (getattr(late, t).select(*DAY_KEYS) for t in FACT_TABLES)).distinct(), f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    affected = tables.with_tables(**{t: only_days(getattr(tables, t), days) for t in FACT_TABLES})
    write_parquet(player_load_report(affected, settings), f"{folder}/computed")
    computed = spark.read.schema(REPORT).parquet(f"{folder}/computed")

    months = [r[0] for r in with_month(days).select(MONTH).distinct().collect()]  # a few for each year
    stored = spark.table(name).filter(F.col(MONTH).isin(months))
    before = only_days(stored, days).select(*REPORT.fieldNames())
    write_parquet(changed_rows(before, computed), f"{folder}/changes")
    updated = only_days(stored, days, "left_anti").unionByName(with_month(computed))
    write_parquet(updated, f"{folder}/months", [MONTH])
    for month in months:
        place = f"PARTITION ({MONTH} = '{month}')"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {place}")
        spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{folder}/months/{MONTH}={month}'")
    spark.catalog.refreshTable(name)
    return spark.read.parquet(f"{folder}/changes")
