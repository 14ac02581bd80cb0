"""Joins that add context to feed rows: dimensions, match offsets and questionnaires.

Dimension joins are inner equi-joins; Spark broadcasts a dimension while its size in
bytes allows. One small job for each report checks the keys that it joins on.
Questionnaire tables grow with the feeds, so they are pre-aggregated to one row per
join key (map-side partial aggregation) and joined with a regular shuffle join,
which adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchload.settings import DEFAULT_SETTINGS, ReportSettings

# Dimension -> its key column, as the report joins on it.
DIMENSION_KEYS = {"players": "player_id", "teams": "team_id", "match_calendar": "session_date"}


class DimensionKeyError(ValueError):
    """A dimension key is NULL or repeats; every total of the report would be wrong."""


def dimension_key_report(players: DataFrame, teams: DataFrame, calendar: DataFrame,
                         used: Collection[str] = tuple(DIMENSION_KEYS)) -> DataFrame:
    """One row per dimension: rows, NULL keys and key values stored more than once.

    Each table is grouped on its key (partial aggregation first), then reduced to a
    single row, so nothing of unbounded size reaches one task.
    """
    parts = []
    for name, df in (("players", players), ("teams", teams), ("match_calendar", calendar)):
        if name not in used:
            continue
        key = DIMENSION_KEYS[name]
        per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).cast("long").alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "rows",
                "null_keys",
                "repeated_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Dimensions:
    """Dimension columns the report needs."""

    players: DataFrame  # player_id, personal_max_hr
    teams: DataFrame  # team_id, team_name
    calendar: DataFrame  # session_date, team_<N>_days_before/after
    calendar_teams: dict[int, str]


def prepare_dimensions(players: DataFrame, teams: DataFrame, calendar: DataFrame,
                       settings: ReportSettings = DEFAULT_SETTINGS,
                       used: Collection[str] = tuple(DIMENSION_KEYS)) -> Dimensions:
    """Validate the keys of the dimensions in ``used`` and select the columns to join.

    Raises DimensionKeyError when such a key is NULL or repeats, since a repeated key would
    multiply feed rows and inflate every sum.
    """
    checks = dimension_key_report(players, teams, calendar, used).collect()
    bad = [f"{r['table_name']}: {r['null_keys']} NULL and {r['repeated_keys']} repeated {r['key_column']} values"
           for r in checks if r["null_keys"] or r["repeated_keys"]]
    if bad:
        raise DimensionKeyError("dimension keys are not unique: " + "; ".join(bad))
    calendar_teams = settings.teams_in_calendar(calendar.columns)
    offsets = [f"{prefix}_days_{side}" for prefix in calendar_teams.values() for side in ("before", "after")]
    return Dimensions(players.select("player_id", "personal_max_hr"), teams.select("team_id", "team_name"),
                      calendar.select("session_date", *offsets), calendar_teams)


def offset_columns(calendar_teams: dict[int, str], team_id: Column) -> dict[str, Column]:
    """days_before_match / days_after_match from the calendar columns of the row's team;
    NULL for a team without calendar columns."""
    result = {}
    for side in ("before", "after"):
        expr = None
        for team, prefix in calendar_teams.items():
            value = F.col(f"{prefix}_days_{side}")
            expr = F.when(team_id == F.lit(team), value) if expr is None else expr.when(team_id == F.lit(team), value)
        result[f"days_{side}_match"] = (expr if expr is not None else F.lit(None)).cast("long")
    return result


def match_day_offsets(df: DataFrame, dims: Dimensions) -> DataFrame:
    """Inner-join the calendar on session_date (unknown dates drop the row) and add the
    team's days before and after the nearest match."""
    joined = df.join(dims.calendar, on="session_date", how="inner")
    calendar_columns = [f"{prefix}_days_{side}" for prefix in dims.calendar_teams.values() for side in ("before", "after")]
    return joined.withColumns(offset_columns(dims.calendar_teams, F.col("team_id"))).drop(*calendar_columns)


def join_dimensions(df: DataFrame, dims: Dimensions, offsets: bool = True) -> DataFrame:
    """Star join on player, team and date: adds personal_max_hr, team_name and (with
    ``offsets``) the match offsets; rows missing from any dimension are dropped."""
    joined = df.join(dims.players, on="player_id", how="inner").join(dims.teams, on="team_id", how="inner")
    if offsets:
        return match_day_offsets(joined, dims)
    return joined.join(dims.calendar.select("session_date"), on="session_date", how="left_semi")


def rpe_by_slot(rpe: DataFrame) -> DataFrame:
    """Mean RPE per player, date and half-day; every stored answer counts."""
    return rpe.groupBy("player_id", "session_date", "day_part").agg(F.avg("rpe").alias("rpe"))


def readiness_by_day(readiness: DataFrame) -> DataFrame:
    """Mean readiness score per player and date; every stored answer counts."""
    return readiness.groupBy("player_id", "session_date").agg(F.avg("readiness_score").alias("readiness_score"))


def attach_rpe(df: DataFrame, rpe: DataFrame) -> DataFrame:
    """Add the mean RPE of the same player, date and half-day (exact text match of the
    half-day; NULL keys never match). Never changes the row count."""
    return df.join(rpe_by_slot(rpe), on=["player_id", "session_date", "day_part"], how="left")


def attach_readiness(df: DataFrame, readiness: DataFrame) -> DataFrame:
    """Add the mean readiness score of the same player and date. Never changes the row count."""
    return df.join(readiness_by_day(readiness), on=["player_id", "session_date"], how="left")
