"""Row filters of the report. Each is a plain ``filter`` so Catalyst can push it into
the Parquet scan and prune row groups before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchload.functions.labels import TEAM_TRAINING

# Period names that are not part of a team-training session (exact, case-sensitive).
NON_TEAM_PERIODS = ("Extra", "individueel", "herstel")
# Remark of a stored row that already totals an exercise's parts.
WHOLE_EXERCISE = "Whole exercise"

# Exclusion flags that still allow a row into the report: the wearable detail rows
# also accept 2 ("partly valid"); tracking rows and every roll-up accept only 0.
WEARABLE_ALLOWED = (0, 2)
STRICT_ALLOWED = (0,)


def valid_condition(allowed: Iterable[int] = STRICT_ALLOWED, flag: str = "exclude_flag") -> Column:
    """Exclusion flag NULL or one of ``allowed``."""
    column = F.col(flag)
    return column.isNull() | column.isin(*allowed)


def team_training_condition() -> Column:
    """Activity 'TR' and a period that is not NULL, 'Extra', 'individueel' or 'herstel'."""
    period = F.col("period_name")
    return (F.col("activity") == F.lit(TEAM_TRAINING)) & period.isNotNull() & ~period.isin(*NON_TEAM_PERIODS)


def match_period_condition(activity: str, marker: str) -> Column:
    """Period name holds the marker and the activity equals ``activity``."""
    return F.col("period_name").contains(marker) & (F.col("activity") == F.lit(activity))


def exercise_part_condition() -> Column:
    """Activity 'TR' and a remark that is neither NULL nor 'Whole exercise'."""
    remark = F.col("remark")
    return (F.col("activity") == F.lit(TEAM_TRAINING)) & remark.isNotNull() & (remark != F.lit(WHOLE_EXERCISE))


def filter_valid(df: DataFrame, allowed: Iterable[int] = STRICT_ALLOWED, flag: str = "exclude_flag") -> DataFrame:
    """Keep rows whose exclusion flag is NULL or one of ``allowed``."""
    return df.filter(valid_condition(allowed, flag))


def filter_team_training(df: DataFrame) -> DataFrame:
    """Team-training periods: activity 'TR' and a period that is not NULL, 'Extra',
    'individueel' or 'herstel'. Matching is exact, so 'Individueel' stays."""
    return df.filter(team_training_condition())


def filter_match_periods(df: DataFrame, activity: str, marker: str) -> DataFrame:
    """Match periods: the period name holds the marker and the activity is ``activity``
    ('WD' for matches, 'OEF' for friendlies)."""
    return df.filter(match_period_condition(activity, marker))


def filter_exercise_parts(df: DataFrame) -> DataFrame:
    """Exported parts of training exercises; stored whole-exercise rows are dropped so
    that an exercise is not counted twice when it is rebuilt from its parts."""
    return df.filter(exercise_part_condition())
