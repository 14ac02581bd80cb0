"""Typical load by role and by exercise, and load data that outside researchers may have."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchload.functions.labels import MATCH, classify_activity, strip_exercise_prefix
from pitchload.functions.metrics import speed_zones
from pitchload.operators.enrich import join_dimensions
from pitchload.operators.filters import STRICT_ALLOWED, filter_exercise_parts, filter_valid
from pitchload.plans.branches import external_load_report, positioning_detail, wearable_detail
from pitchload.plans.monitoring import LOADS, delivered_once, iso_year
from pitchload.plans.report import dimensions
from pitchload.plans.sessions import wearable_rows
from pitchload.schemas import DISTANCE_ZONES
from pitchload.settings import DEFAULT_SETTINGS, ReportSettings
from pitchload.sources.tables import FeedTables

LEAST_PLAYERS = 5
GROUP = ["season", "iso_week", "activity", "team_id"]


def player_position_profile(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean minutes and metres in each speed zone per match position and season. A player who
    changes position in a match appears once for each."""
    rows = join_dimensions(delivered_once(tables).positioning, dimensions(tables, settings), offsets=False)
    activity = classify_activity(F.col("session_kind"), F.col("exercise_name"), F.col("remark"))
    rows = rows.filter((activity == MATCH) & F.col("exercise_name").contains(settings.marker) & F.col("match_position").isNotNull())
    measures = ["duration_min", "total_distance", *DISTANCE_ZONES]
    appearances = (rows.withColumns(speed_zones([F.col(f"speed_band_{k}") for k in range(6)]))
                   .groupBy("player_id", "session_date", "match_position").agg(*(F.sum(x).alias(x) for x in measures)))
    return (appearances.join(tables.match_calendar.select("session_date", "season"), "session_date").groupBy("match_position", "season")
            .agg(F.countDistinct("player_id").alias("players"), F.count("*").alias("appearances"), *(F.avg(x).alias(f"mean_{x}") for x in measures)))


def exercise_intensity(tables: FeedTables) -> DataFrame:
    """Distance, high-intensity distance and time at a high heart rate per minute of each training
    exercise and pitch size. Numbering, capitals and spaces around names do not matter."""
    rows = filter_exercise_parts(filter_valid(wearable_rows(tables), STRICT_ALLOWED)).filter("period_name is not null")
    plain = lambda name: F.lower(F.trim(name))
    minutes = F.col("duration_min")
    rates = {"distance_per_min": "total_distance", "high_intensity_per_min": "high_intensity_distance", "high_hr_share": "hr_high_min"}
    rate = lambda x: F.try_divide(F.sum(F.when(minutes.isNotNull(), F.col(x))), F.sum(F.when(F.col(x).isNotNull(), minutes)))
    return rows.groupBy(plain(strip_exercise_prefix(F.col("period_name"))).alias("exercise"), plain(F.col("pitch_size")).alias("pitch")).agg(
        F.countDistinct("player_id").alias("players"), F.countDistinct("player_id", "session_date").alias("player_days"),
        *(rate(x).alias(name) for name, x in rates.items()))


def load_by_team_and_week(tables: FeedTables) -> DataFrame:
    """Players and load by team, ISO week and activity, with all subtotals. ``all_teams``,
    ``all_weeks`` and ``all_activities`` mark what a row sums over, since an activity may itself
    be NULL. Rows are reduced to one a player and day before they are spread over the totals."""
    keys = {"teams": F.col("team_id"), "weeks": F.struct(iso_year("session_date").alias("iso_year"), F.weekofyear("session_date").cast("long").alias("iso_week")),
            "activities": F.col("activity")}
    days = (wearable_rows(tables).groupBy("player_id", "session_date", *(x.alias(n) for n, x in keys.items()))
            .agg(*(F.sum(x).alias(x) for x in LOADS)))
    totals = days.cube(*keys).agg(*((F.grouping(n) == 1).alias(f"all_{n}") for n in keys), F.countDistinct("player_id").alias("players"),
                                  F.countDistinct("player_id", "session_date").alias("player_days"), *(F.sum(x).alias(x) for x in LOADS))
    return totals.select(F.col("teams").alias("team_id"), "weeks.iso_year", "weeks.iso_week", F.col("activities").alias("activity"),
                         *(f"all_{n}" for n in keys), "players", "player_days", *LOADS)


def open_groups(people: DataFrame, least: int) -> DataFrame:
    """Which groups may be shown, and under which team: ``shown_team`` is NULL where a team alone
    has too few players. Groups that stay too small are left out."""
    players = people.distinct()
    teams = players.groupBy(*GROUP).agg(F.when(F.count("player_id") >= least, F.col("team_id")).alias("shown_team"))
    wider = [*GROUP[:-1], "shown_team"]
    shown = same_group(players, teams, GROUP).select("player_id", *wider).distinct()
    enough = shown.groupBy(*wider).agg(F.count("player_id").alias("players")).filter(F.col("players") >= least).drop("players")
    return same_group(teams, enough, wider)


def same_group(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which NULL equals NULL."""
    other = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    return left.join(other, reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys))).drop(*(f"other_{k}" for k in keys))


def research_extract(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS, secret: str | None = None,
                     least: int = LEAST_PLAYERS) -> DataFrame:
    """Detail rows of all feeds without names, ids or free text, in groups of ``least`` players
    or more by season, week, activity and team.

    ``secret`` turns player ids into codes. Keep it to give a player the same code in a later
    extract; without one, every extract has codes of its own that nobody can trace back.
    """
    dims, secret = dimensions(tables, settings), secret or token_hex(32)
    measures = ["duration_min", "total_distance", *DISTANCE_ZONES, "hr_low_min", "hr_medium_min", "hr_high_min"]
    feeds = {"positioning": positioning_detail(tables, dims, settings), "wearable": wearable_detail(tables, dims, settings), "external": external_load_report(tables, dims)}
    rows = reduce(DataFrame.unionAll, (df.select("player_id", "session_date", F.lit(source).alias("source"), "team_id", "activity", *measures) for source, df in feeds.items()))
    rows = rows.join(tables.match_calendar.select("session_date", "season", "iso_week"), "session_date")
    groups = open_groups(rows.select("player_id", *GROUP), least)
    code = F.sha2(F.concat(F.lit(secret), F.lit(":"), F.col("player_id").cast("string"), F.lit(":"), F.lit(secret)), 256)
    return same_group(rows, groups, GROUP).select(code.alias("player_code"), "source", "season", "iso_week", F.col("shown_team").alias("team_id"), "activity", *measures)
