"""Inspection jobs for single rules of the report, each over the full input tables.

Label rules are shown per distinct input value (what each raw name becomes), metric
rules per feed row, lookups and filters on the feed rows they apply to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchload import functions as rules
from pitchload.functions.headers import has_unsafe_characters
from pitchload.operators import aggregates, enrich, filters, windows
from pitchload.operators.columns import header_table
from pitchload.operators.measures import DIVE_BANDS
from pitchload.operators.setops import replicate_rows
from pitchload.plans import report
from pitchload.schemas import DISTANCE_ZONES, HR_ZONES, INPUT_SCHEMAS, JUMPS
from pitchload.settings import DEFAULT_SETTINGS
from pitchload.sources.tables import FeedTables

MARKER = DEFAULT_SETTINGS.marker
DAY = ["player_id", "session_date"]
ROW_KEYS = ["session_date", "recorded_at", "player_id"]
REPLICATE_COPIES = 21


def _tables(spark: SparkSession, source_dir: str) -> FeedTables:
    return FeedTables.from_parquet_dir(spark, source_dir)


# --- per-day aggregates of the wearable feed -------------------------------------------

def sum_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 24 summed load measures per player and day, every stored row counted."""
    return aggregates.sum_load(_tables(spark, source_dir).wearable_periods, DAY)


def peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak heart rate and speed and worst quality flags per player and day."""
    return aggregates.peak_load(_tables(spark, source_dir).wearable_periods, DAY)


def mean_heart_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of period mean heart rates per player and day."""
    return aggregates.mean_heart_rate(_tables(spark, source_dir).wearable_periods, DAY)


def group_relative_hr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day peak and mean of period maxima relative to the personal maximum."""
    tables = _tables(spark, source_dir)
    dims = report.dimensions(tables, used=("players",))
    return aggregates.group_relative_hr(tables.wearable_periods, dims.players, DAY)


def daily_peak_hr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wearable row with the player's highest heart rate of the day."""
    w = _tables(spark, source_dir).wearable_periods
    return windows.daily_peak_hr(w.select("table_row_skey", *DAY, "max_hr"), w).select(
        "table_row_skey", *DAY, "max_hr", "day_max_hr")


def daily_mean_hr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wearable row with the player's mean of period mean heart rates of the day."""
    w = _tables(spark, source_dir).wearable_periods
    return windows.daily_mean_hr(w.select("table_row_skey", *DAY, "mean_hr"), w).select(
        "table_row_skey", *DAY, "mean_hr", "day_mean_hr")


# --- row filters and column mapping -----------------------------------------------------

def map_feed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable distance bands, dives and jumps under their report names."""
    w = _tables(spark, source_dir).wearable_periods
    bands = {f"speed_band_{k}": zone for k, zone in enumerate(DISTANCE_ZONES, start=1)}
    dives = {source: name for name, source in DIVE_BANDS.items()}
    return w.select("table_row_skey", "session_date", "player_id", "total_distance",
                    *[F.col(s).alias(d) for s, d in {**bands, **dives}.items()], *JUMPS)


def filter_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable rows usable for the detail report (flag NULL, 0 or 2)."""
    return filters.filter_valid(_tables(spark, source_dir).wearable_periods, filters.WEARABLE_ALLOWED)


def filter_team_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-training wearable periods."""
    return filters.filter_team_training(_tables(spark, source_dir).wearable_periods)


def filter_match_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable match periods (marker in the name, activity 'WD')."""
    return filters.filter_match_periods(_tables(spark, source_dir).wearable_periods, "WD", MARKER)


def filter_exercise_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported parts of training exercises."""
    return filters.filter_exercise_parts(_tables(spark, source_dir).wearable_periods)


# --- joins and lookups ------------------------------------------------------------------

def join_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable rows of known players, teams and dates with team name and personal maximum."""
    tables = _tables(spark, source_dir)
    dims = report.dimensions(tables)
    rows = tables.wearable_periods.select("table_row_skey", "session_date", "team_id", "player_id")
    return enrich.join_dimensions(rows, dims, offsets=False).select(
        "table_row_skey", "session_date", "team_id", "player_id", "team_name", "personal_max_hr")


def match_day_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable rows of calendar dates with the team's days before and after a match."""
    tables = _tables(spark, source_dir)
    dims = report.dimensions(tables, used=("match_calendar",))
    rows = tables.wearable_periods.select("table_row_skey", "session_date", "team_id")
    return enrich.match_day_offsets(rows, dims).select(
        "table_row_skey", "session_date", "team_id", "days_before_match", "days_after_match")


def attach_rpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wearable row with the mean RPE of its player, date and half-day."""
    tables = _tables(spark, source_dir)
    rows = tables.wearable_periods.select("table_row_skey", "player_id", "session_date", "day_part")
    return enrich.attach_rpe(rows, tables.rpe_answers).select(
        "table_row_skey", "player_id", "session_date", "day_part", "rpe")


def attach_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wearable row with the mean readiness score of its player and date."""
    tables = _tables(spark, source_dir)
    rows = tables.wearable_periods.select("table_row_skey", "player_id", "session_date")
    return enrich.attach_readiness(rows, tables.readiness_answers).select(
        "table_row_skey", "player_id", "session_date", "readiness_score")


def questionnaire_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and day: mean RPE per half-day, mean readiness and answer counts."""
    tables = _tables(spark, source_dir)
    slot = F.col("day_part")
    rpe = tables.rpe_answers.groupBy(*DAY).agg(
        F.avg(F.when(slot == F.lit("AM"), F.col("rpe"))).alias("rpe_am"),
        F.avg(F.when(slot == F.lit("PM"), F.col("rpe"))).alias("rpe_pm"),
        F.count(F.lit(1)).alias("rpe_answer_count"),
    )
    ready = tables.readiness_answers.groupBy(*DAY).agg(
        F.avg("readiness_score").alias("readiness_score"),
        F.count(F.lit(1)).alias("readiness_answer_count"),
    )
    joined = rpe.join(ready, on=DAY, how="full")
    return joined.select(
        *DAY, "rpe_am", "rpe_pm", "readiness_score",
        F.coalesce("rpe_answer_count", F.lit(0)).cast("long").alias("rpe_answer_count"),
        F.coalesce("readiness_answer_count", F.lit(0)).cast("long").alias("readiness_answer_count"),
    )


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL keys and repeated keys of each dimension the report joins on."""
    tables = _tables(spark, source_dir)
    return enrich.dimension_key_report(tables.players, tables.teams, tables.match_calendar)


# --- label rules, per distinct input ------------------------------------------------------

def positioning_exercise_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each (exercise name, part) pair of the tracking feed is labelled."""
    pairs = _tables(spark, source_dir).positioning.select(
        F.col("exercise_name").alias("source_name"), F.col("exercise_part").alias("source_part")).distinct()
    return pairs.withColumn("exercise_name", rules.positioning_exercise_name(
        F.col("source_name"), F.col("source_part"), MARKER))


def wearable_exercise_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each (period, remark, activity) of the wearable feed is labelled."""
    triples = _tables(spark, source_dir).wearable_periods.select("period_name", "remark", "activity").distinct()
    return triples.withColumn("exercise_name", rules.wearable_exercise_name(
        F.col("period_name"), F.col("remark"), F.col("activity"), MARKER))


def strip_exercise_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tracking exercise name without its numbering prefix."""
    names = _tables(spark, source_dir).positioning.select("exercise_name").distinct()
    return names.withColumn("stripped", rules.strip_exercise_prefix(F.col("exercise_name")))


def exercise_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading parenthesised digit of each tracking exercise name."""
    names = _tables(spark, source_dir).positioning.select("exercise_name").distinct()
    return names.withColumn("number", rules.exercise_number(F.col("exercise_name")))


def split_remark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each packed tracking remark unpacked into qualifier, pitch size and comment."""
    remarks = _tables(spark, source_dir).positioning.select("remark").distinct()
    return remarks.withColumns(rules.split_remark(F.col("remark"))).select(
        "remark", "exercise_qualifier", "pitch_size", "comment")


def exercise_part_swap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (exercise name, part) pair with the part the report shows."""
    pairs = _tables(spark, source_dir).positioning.select("exercise_name", "exercise_part").distinct()
    return pairs.withColumn("part", rules.exercise_part(F.col("exercise_name"), F.col("exercise_part"), MARKER))


def classify_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity code of each (session kind, exercise name, remark) of the tracking feed."""
    triples = _tables(spark, source_dir).positioning.select("session_kind", "exercise_name", "remark").distinct()
    return triples.withColumn("activity", rules.classify_activity(
        F.col("session_kind"), F.col("exercise_name"), F.col("remark")))


def player_display_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display name of each player."""
    players = _tables(spark, source_dir).players
    return players.select("player_id", rules.player_display_name(F.col("initial"), F.col("last_name")).alias("display_name"))


def duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct wearable duration text in minutes."""
    texts = _tables(spark, source_dir).wearable_periods.select("duration").distinct()
    return texts.withColumn("minutes", rules.duration_minutes(F.col("duration")))


def hr_error_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart-rate error of each (sensor fault, exclusion flag) pair of the tracking feed."""
    pairs = _tables(spark, source_dir).positioning.select("hr_fault", "exclude_hr").distinct()
    return pairs.withColumn("hr_error", rules.hr_error_flag(F.col("hr_fault"), F.col("exclude_hr")))


# --- metric rules, per feed row -----------------------------------------------------------

def speed_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speed-zone distances and high-intensity distance of each wearable row."""
    w = _tables(spark, source_dir).wearable_periods
    zones = rules.speed_zones([F.col(f"speed_band_{k}") for k in range(1, 7)])
    return w.select("table_row_skey", *[expr.alias(name) for name, expr in zones.items()])


def acceleration_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accelerations plus decelerations per category of each tracking row."""
    p = _tables(spark, source_dir).positioning
    counts = rules.acceleration_counts([F.col(f"accel_{k}") for k in (1, 2, 3)], [F.col(f"decel_{k}") for k in (1, 2, 3)])
    return p.select(*ROW_KEYS, *[expr.alias(name) for name, expr in counts.items()])


def hr_zones_from_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart-rate zone minutes of each tracking row."""
    p = _tables(spark, source_dir).positioning
    zones = rules.hr_zones_from_seconds([F.col(f"hr_seconds_{k}") for k in range(6)])
    return p.select(*ROW_KEYS, *[zones[name].alias(name) for name in HR_ZONES])


def hr_zones_from_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart-rate zone minutes of each wearable row from its band durations."""
    w = _tables(spark, source_dir).wearable_periods
    zones = rules.hr_zones_from_durations([F.col(f"hr_duration_{k}") for k in range(1, 7)])
    return w.select("table_row_skey", *[zones[name].alias(name) for name in HR_ZONES])


def relative_hr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean heart rate of each tracking row of a known player relative to the personal maximum."""
    tables = _tables(spark, source_dir)
    dims = report.dimensions(tables, used=("players",))
    rows = tables.positioning.select(*ROW_KEYS, "mean_hr").join(dims.players, on="player_id", how="inner")
    return rows.select(*ROW_KEYS, "mean_hr", "personal_max_hr",
                       rules.relative_hr(F.col("mean_hr"), F.col("personal_max_hr")).alias("relative_mean_hr"))


def speed_kmh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak speed of each tracking row in km/h."""
    p = _tables(spark, source_dir).positioning
    return p.select(*ROW_KEYS, "max_speed_ms", rules.speed_kmh(F.col("max_speed_ms")).alias("max_speed_kmh"))


# --- schema rules ---------------------------------------------------------------------------

def _stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table with its columns named as stored (only the Parquet footer is read)."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each header of the external load list, as stored, with its plain name."""
    return header_table(spark, _stored(spark, source_dir, "external_load"))


def drop_unsafe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the eight inputs whose names hold parentheses and are dropped on cleaning."""
    rows = [(name, column) for name in INPUT_SCHEMAS
            for column in _stored(spark, source_dir, name).columns if has_unsafe_characters(column)]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def replicate_rpe_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every RPE answer row 21 times, keys unchanged."""
    return replicate_rows(_tables(spark, source_dir).rpe_answers, REPLICATE_COPIES)
