"""Jobs that put sessions in context: for medical staff, coaches and outside researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchload.plans import profiles, sessions
from pitchload.sources.tables import FeedTables


def readiness_before_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """What staff knew of a player's readiness when a session began."""
    return sessions.readiness_before_session(FeedTables.from_parquet_dir(spark, source_dir))


def compare_tracking_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions that both tracking systems recorded, side by side."""
    return sessions.compare_tracking_systems(FeedTables.from_parquet_dir(spark, source_dir))


def expected_exertion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exertion that load and habit suggest, beside the one given."""
    return sessions.expected_exertion(FeedTables.from_parquet_dir(spark, source_dir))


def unusual_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions far from the player's own median distance."""
    return sessions.unusual_sessions(FeedTables.from_parquet_dir(spark, source_dir))


def training_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spells of regular training per player, and the absences between them."""
    return sessions.training_spells(FeedTables.from_parquet_dir(spark, source_dir))


def return_to_play(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's way back from rehab to team training and matches."""
    return sessions.return_to_play(FeedTables.from_parquet_dir(spark, source_dir))


def player_position_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean load per match position and season."""
    return profiles.player_position_profile(FeedTables.from_parquet_dir(spark, source_dir))


def exercise_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How demanding each training exercise is per minute, by pitch size."""
    return profiles.exercise_intensity(FeedTables.from_parquet_dir(spark, source_dir))


def load_by_team_and_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load by team, week and activity with all subtotals."""
    return profiles.load_by_team_and_week(FeedTables.from_parquet_dir(spark, source_dir))


def research_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load data without names or ids, in groups of at least five players."""
    return profiles.research_extract(FeedTables.from_parquet_dir(spark, source_dir))
