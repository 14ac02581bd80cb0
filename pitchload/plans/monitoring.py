"""Load monitoring built on the report's detail rows: weekly load, load spikes, strain,
the rhythm of load before matches, and the feed rows that the report leaves out."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchload.operators.enrich import DIMENSION_KEYS, join_dimensions
from pitchload.operators.filters import STRICT_ALLOWED, WEARABLE_ALLOWED, filter_valid, valid_condition
from pitchload.plans.branches import external_load_report, positioning_detail, wearable_detail, wearable_load
from pitchload.plans.report import dimensions
from pitchload.settings import DEFAULT_SETTINGS, ReportSettings
from pitchload.sources.tables import FeedTables

LOADS = ("duration_min", "total_distance", "high_intensity_distance")
SESSION = ["player_id", "session_date", "day_part"]
ACUTE_DAYS, CHRONIC_DAYS = 7, 28
#: Days after which a smoothed load has forgotten a session: less than 1e-31 of its weight is left.
FORGOTTEN_DAYS = 1024


def delivered_once(tables: FeedTables) -> FeedTables:
    """The feeds' valid rows, each counted once however often it was delivered. Copies are
    alike, so rows are filtered first, which reaches the scan."""
    return tables.with_tables(positioning=filter_valid(tables.positioning, STRICT_ALLOWED).distinct(),
                              wearable_periods=filter_valid(tables.wearable_periods, WEARABLE_ALLOWED).dropDuplicates(["table_row_skey"]),
                              external_load=tables.external_load.dropDuplicates(["id"]))


def iso_year(date: str) -> Column:
    """The year that the ISO week of a date belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), F.col(date)).cast("long")


def weekly_load_summary(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions and summed load of each feed per player and ISO week. Two systems may track
    one session, so it counts once but its load stays apart by feed."""
    dims, once = dimensions(tables, settings), delivered_once(tables)
    feeds = {"positioning": positioning_detail(once, dims, settings), "wearable": wearable_detail(once, dims, settings),
             "external": external_load_report(once, dims)}
    rows = reduce(DataFrame.unionAll, (df.select(*SESSION, "activity", *LOADS, F.lit(feed).alias("feed")) for feed, df in feeds.items()))
    sums = {f"{feed}_{load}": F.when(F.col("feed") == feed, F.col(load)) for feed in feeds for load in LOADS}
    sessions = rows.groupBy(*SESSION).agg(
        F.max(F.coalesce(F.col("activity") == "TR", F.lit(False)).cast("long")).alias("training"),
        F.max(F.coalesce(F.col("activity") == "WD", F.lit(False)).cast("long")).alias("match"),
        *(F.sum(value).alias(name) for name, value in sums.items()))
    return (sessions.join(tables.match_calendar.select("session_date", "iso_week"), "session_date")
            .groupBy("player_id", iso_year("session_date").alias("iso_year"), F.col("iso_week").cast("long").alias("iso_week"))
            .agg(F.count("*").alias("sessions"), F.sum("training").alias("training_sessions"), F.sum("match").alias("match_sessions"),
                 *(F.sum(name).alias(name) for name in sums)))


def distance_by_day(tables: FeedTables, settings: ReportSettings) -> DataFrame:
    """Each player's distance on every day between the first and last session, with the number
    of days since the first. Days without a session have none."""
    dims, wearable = dimensions(tables, settings), delivered_once(tables).wearable_periods
    kept = join_dimensions(wearable, dims, offsets=False)
    daily = kept.groupBy("player_id", "session_date").agg(F.coalesce(F.sum("total_distance"), F.lit(0.0)).alias("distance"))
    span = daily.groupBy("player_id").agg(F.posexplode(F.sequence(F.min("session_date"), F.max("session_date"))).alias("day_number", "session_date"))
    return span.join(daily, ["player_id", "session_date"], "left").fillna(0.0, ["distance"])


def acute_chronic_load_ratio(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distance of the last 7 over that of the last 28 days, for each player and day between
    the player's first and last session. A player has one row a day before the windows are
    summed, so a window never holds more than 28."""
    days = Window.partitionBy("player_id").orderBy(F.unix_date("session_date"))
    last = lambda n: F.sum("distance").over(days.rangeBetween(1 - n, 0))
    found = (distance_by_day(tables, settings)
             .select("player_id", "session_date", last(ACUTE_DAYS).alias("acute_distance"), last(CHRONIC_DAYS).alias("chronic_distance")))
    return (found.join(tables.match_calendar.select("session_date"), "session_date", "left_semi")
            .select("player_id", "session_date", "acute_distance", "chronic_distance",
                    F.when(F.col("chronic_distance") != 0, F.col("acute_distance") / F.col("chronic_distance")).alias("ratio")))


def smoothed(daily: DataFrame, load: str, spans: dict[str, int]) -> DataFrame:
    """Add an exponentially weighted mean of ``load`` for each name in ``spans``: with a span of n
    days, a day weighs ``1 - 2 / (n + 1)`` times as much as the next. ``daily`` has one row for
    each ``player_id`` and ``day_number``, counted from 0.

    A history is cut into blocks of ``FORGOTTEN_DAYS`` days. Each block also gets the days of the
    one before it, and nothing older matters, so the blocks are summed side by side.
    """
    day = F.col("day_number")
    block = F.floor(day / FORGOTTEN_DAYS)
    within = day - F.col("block") * FORGOTTEN_DAYS
    so_far = Window.partitionBy("player_id", "block").orderBy("day_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = {}
    for name, span in spans.items():
        fading = F.lit(1 - 2 / (span + 1))
        weighed = F.sum(F.col(load) * F.pow(fading, -within)).over(so_far) * F.pow(fading, within)
        means[name] = weighed * (1 - fading) / (1 - F.pow(fading, day + 1))
    return daily.withColumn("block", F.explode(F.array(block, block + 1))).withColumns(means).filter(within >= 0).drop("block")


def smoothed_load_ratio(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent over usual daily distance, both as exponentially weighted means, for each player and
    day between the first and last session. A hard session fades out instead of leaving the
    sum at once after 7 or 28 days."""
    means = smoothed(distance_by_day(tables, settings), "distance", {"acute_mean": ACUTE_DAYS, "chronic_mean": CHRONIC_DAYS})
    return (means.join(tables.match_calendar.select("session_date"), "session_date", "left_semi")
            .select("player_id", "session_date", "distance", "acute_mean", "chronic_mean",
                    F.when(F.col("chronic_mean") != 0, F.col("acute_mean") / F.col("chronic_mean")).alias("ratio")))


def weekly_training_strain(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load (minutes times exertion), monotony (mean over deviation of the seven days) and
    strain (their product) per player and ISO week with a session."""
    rows = wearable_load(delivered_once(tables), dimensions(tables, settings), settings)
    sessions = rows.groupBy(*SESSION).agg((F.sum("duration_min") * F.max("rpe")).alias("load"))
    daily = sessions.groupBy("player_id", "session_date").agg(
        F.count("*").alias("sessions"), F.sum(F.col("load").isNull().cast("long")).alias("without"), F.coalesce(F.sum("load"), F.lit(0.0)).alias("load"))
    weekly = daily.groupBy("player_id", iso_year("session_date").alias("iso_year"), F.weekofyear("session_date").cast("long").alias("iso_week")).agg(
        F.sum("sessions").alias("sessions"), F.sum("without").alias("sessions_without_load"), F.sum("load").alias("weekly_load"),
        F.array_sort(F.collect_list("load")).alias("days"))  # at most seven
    days = F.concat("days", F.array_repeat(F.lit(0.0), 7 - F.size("days")))
    mean = F.col("weekly_load") / 7
    squares = F.aggregate("days", F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean))
    monotony = F.when(F.array_min("days") != F.array_max("days"), mean / F.sqrt(squares / 7))
    return weekly.withColumn("days", days).withColumn("monotony", monotony).select(
        "player_id", "iso_year", "iso_week", "sessions", "sessions_without_load", "weekly_load", "monotony",
        (F.col("weekly_load") * F.col("monotony")).alias("strain"))


def match_day_load_profile(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean load of a team's players by days before the next match, and its distance as a
    percentage of match day."""
    rows = wearable_detail(delivered_once(tables), dimensions(tables, settings), settings).filter("days_before_match is not null")
    per_player = rows.groupBy("player_id", "team_id", "session_date", "days_before_match").agg(*(F.sum(x).alias(x) for x in LOADS))
    profile = per_player.groupBy("team_id", "days_before_match").agg(
        F.count("*").alias("player_days"), *(F.avg(x).alias(f"mean_{x}") for x in LOADS))
    match_day = profile.filter("days_before_match = 0").select("team_id", F.col("mean_total_distance").alias("on_match_day"))
    return profile.join(match_day, "team_id", "left").select(
        *profile.columns, F.when(F.col("on_match_day") != 0, 100 * F.col("mean_total_distance") / F.col("on_match_day")).alias("pct_of_match_day"))


# Why a feed row is left out: reason -> the dimension that lacks its key.
UNKNOWN = {"unknown_player": "players", "unknown_team": "teams", "unknown_date": "match_calendar"}
REJECTED_COLUMNS = ("session_date", "day_part", "team_id", "player_id", "total_distance")


def rejected_rows(df: DataFrame, name: str, tables: FeedTables, excluded: Column, checked: Collection[str] = tuple(UNKNOWN)) -> DataFrame:
    """Rows of one feed that are excluded or miss a dimension in ``checked``, with every
    reason as true or false. A NULL key is unknown; repeated rows repeat."""
    rows = df.select(F.lit(name).alias("table_name"), *REJECTED_COLUMNS, excluded.alias("excluded"))
    for reason, dimension in UNKNOWN.items():
        if reason not in checked:
            rows = rows.withColumn(reason, F.lit(False))
            continue
        key = DIMENSION_KEYS[dimension]
        known = getattr(tables, dimension).select(F.col(key).alias("known_key")).distinct()
        rows = (rows.join(known, F.col(key) == F.col("known_key"), "left")
                .withColumn(reason, F.col("known_key").isNull()).drop("known_key"))
    return rows.filter(reduce(or_, map(F.col, ("excluded", *UNKNOWN))))


def rejected_feed_rows(tables: FeedTables) -> DataFrame:
    """Every row of the three feeds that no detail branch of the report holds, and why.
    External records are only dropped for an unknown date."""
    return reduce(DataFrame.unionAll, (
        rejected_rows(tables.positioning, "positioning", tables, ~valid_condition(STRICT_ALLOWED)),
        rejected_rows(tables.wearable_periods, "wearable_periods", tables, ~valid_condition(WEARABLE_ALLOWED)),
        rejected_rows(tables.external_load, "external_load", tables, F.lit(False), ["unknown_date"])))
