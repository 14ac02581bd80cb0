"""Sessions beside what else is known of them: readiness before the start, the other tracking
system, the exertion that their load suggests, and the way back from rehab."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchload.functions.clocks import at_time_of_day
from pitchload.functions.labels import FRIENDLY, INDIVIDUAL_TRAINING, MATCH, REHAB, TEAM_TRAINING, classify_activity
from pitchload.functions.metrics import speed_kmh
from pitchload.operators.enrich import attach_rpe, join_dimensions
from pitchload.operators.filters import NON_TEAM_PERIODS
from pitchload.operators.measures import minutes_from_seconds, with_wearable_measures
from pitchload.plans.monitoring import LOADS, SESSION, delivered_once
from pitchload.plans.report import dimensions
from pitchload.sources.tables import FeedTables

TIMES_SPREAD, LEAST_SESSIONS = 4.0, 10
#: Days without a session after which a player counts as having been away.
LONGEST_BREAK = 7


def wearable_rows(tables: FeedTables) -> DataFrame:
    """Valid wearable rows of known players, teams and dates with their load measures."""
    rows = join_dimensions(delivered_once(tables).wearable_periods, dimensions(tables), offsets=False)
    return with_wearable_measures(rows).withColumns(minutes_from_seconds())


def readiness_before_session(tables: FeedTables) -> DataFrame:
    """The latest readiness score that a player had given when a session began, and the mean of
    all until then.

    Answers are first summed up by day, so that the running totals of a player hold one row a
    day; only answers of the session's own day are compared with its start.
    """
    rows = join_dimensions(delivered_once(tables).wearable_periods, dimensions(tables), offsets=False)
    sessions = (rows.select("player_id", at_time_of_day(F.col("session_date"), F.col("start_time")).alias("at"))
                .filter("at is not null").distinct())
    answers = (tables.readiness_answers.filter("readiness_score is not null").dropDuplicates(["answer_id"])
               .select("player_id", F.col("answered_at").alias("at"), F.struct("answered_at", "answer_id", "readiness_score").alias("answer")))
    events = (sessions.withColumn("answer", F.lit(None).cast(answers.schema["answer"].dataType)).unionByName(answers)
              .withColumn("day", F.to_date("at")))
    known = lambda answer, score, count: (F.max(answer), F.sum(score), F.sum(count))
    names = ("answer", "total", "answers")
    given, one = F.col("answer.readiness_score"), F.col("answer").isNotNull().cast("long")
    daily = events.groupBy("player_id", "day").agg(*(x.alias(n) for x, n in zip(known("answer", given, one), names)))
    earlier = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select("player_id", "day", *(x.over(earlier).alias(f"earlier_{n}") for x, n in zip(known(*names), names)))
    # At equal times the session comes first, since only earlier answers count.
    today = Window.partitionBy("player_id", "day").orderBy("at", one).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.select("player_id", "day", "at", one.alias("is_answer"), *(x.over(today).alias(n) for x, n in zip(known("answer", given, one), names)))
             .filter("is_answer = 0").join(before, ["player_id", "day"]))
    latest = F.coalesce("answer", "earlier_answer")
    total, count = (F.coalesce(n, F.lit(0)) + F.coalesce(f"earlier_{n}", F.lit(0)) for n in ("total", "answers"))
    return found.select("player_id", F.col("at").alias("session_start"), latest["readiness_score"].alias("readiness_score"),
                        latest["answered_at"].alias("answered_at"), F.when(count > 0, total / count).alias("usual_score"))


def overlapping(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """Pairs of rows with equal ``by`` whose times, ``start`` to ``end`` and ``other_start`` to
    ``other_end``, share more than an instant.

    Both sides are spread over the days they touch and meet there, so a player's rows are only
    compared within a day. A pair that meets on several days counts on the first.
    """
    days = lambda start, end: F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")
    met = left.select("*", days("start", "end")).join(right.select("*", days("other_start", "other_end")), [by, "day"])
    first = F.greatest(F.to_date("start"), F.to_date("other_start"))
    return met.filter((F.col("start") < F.col("other_end")) & (F.col("other_start") < F.col("end")) & (F.col("day") == first)).drop("day")


def compare_tracking_systems(tables: FeedTables) -> DataFrame:
    """Load of each wearable session beside that of the tracking rows that overlap it in time."""
    measures = {**{x: F.sum for x in LOADS}, "max_speed_kmh": F.max, "max_hr": F.max}
    summed = lambda system: [f(x).alias(f"{system}_{x}") for x, f in measures.items()]
    clock = lambda name: at_time_of_day(F.col("session_date"), F.col(name))
    start, end = clock("start_time"), clock("end_time")
    wearable = (wearable_rows(tables).withColumns({"start": start, "end": F.when(end > start, end).otherwise(end + F.expr("INTERVAL 1 DAY"))})
                .filter("start is not null and end is not null").groupBy("player_id", "session_date", "start", "end").agg(*summed("wearable")))
    tracked = join_dimensions(delivered_once(tables).positioning, dimensions(tables), offsets=False).filter("duration_min > 0")
    lasting = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("duration_min") * 60).try_cast("decimal(18,6)"))
    tracked = tracked.select("player_id", F.col("recorded_at").alias("other_start"), (F.col("recorded_at") + lasting).alias("other_end"),
                             "duration_min", "total_distance", (F.col("speed_band_4") + F.col("speed_band_5")).alias("high_intensity_distance"),
                             speed_kmh(F.col("max_speed_ms")).alias("max_speed_kmh"), "max_hr")
    session = ["player_id", "session_date", "start", "end"]
    both = (overlapping(wearable.select(*session), tracked, "player_id").groupBy(*session).agg(*summed("positioning")).join(wearable, session))
    ratio = F.try_divide("positioning_total_distance", "wearable_total_distance")
    return both.select("player_id", "session_date", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                       *(f"{system}_{x}" for system in ("positioning", "wearable") for x in measures), ratio.alias("distance_ratio"))


def shared_weights(sessions: DataFrame, target: str, loads: tuple[str, ...]) -> np.ndarray:
    """Least-squares weights of the loads for the target once each player's own level is taken
    out. Only their products, summed up over all sessions, reach the driver."""
    own = [F.col(x) - F.col(f"mean_{x}") for x in (*loads, target)]
    sums = sessions.agg(*(F.sum(a * b).alias(f"{i}_{j}") for i, a in enumerate(own) for j, b in enumerate(own) if i <= j)).first().asDict()
    products = np.array([[sums[f"{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(len(own))] for i in range(len(own))])
    spread = np.sqrt(np.diag(products)[:-1])
    spread[spread == 0] = 1.0  # loads are put on one scale, so that their units do not matter
    return np.linalg.pinv(products[:-1, :-1] / np.outer(spread, spread), rcond=1e-10) @ (products[:-1, -1] / spread) / spread


def expected_exertion(tables: FeedTables) -> DataFrame:
    """The exertion that a session's load and the player's own habit of rating suggest, beside
    the one given. Weights of the loads are shared by all players."""
    rows = wearable_rows(tables).groupBy(*SESSION).agg(*(F.sum(x).alias(x) for x in LOADS))
    sessions = attach_rpe(rows, tables.rpe_answers).dropna(subset=[*LOADS, "rpe"])
    means = sessions.groupBy("player_id").agg(*(F.avg(x).alias(f"mean_{x}") for x in (*LOADS, "rpe")))
    sessions = sessions.join(means, "player_id")
    weights = shared_weights(sessions, "rpe", LOADS)
    expected = reduce(Column.__add__, (F.lit(float(w)) * (F.col(x) - F.col(f"mean_{x}")) for w, x in zip(weights, LOADS)), F.col("mean_rpe"))
    return sessions.select(*SESSION, *LOADS, "rpe", expected.alias("expected_rpe"))


def unusual_sessions(tables: FeedTables, times: float = TIMES_SPREAD, least: int = LEAST_SESSIONS) -> DataFrame:
    """Sessions whose distance lies more than ``times`` the usual spread from the player's median
    for that activity. The spread is the median distance from the median, so a few odd sessions
    do not widen it; players with fewer than ``least`` sessions of the activity have none.

    Medians come from quantile sketches, which tasks merge without gathering a player's sessions.
    They are exact up to 10,000 sessions.
    """
    own = ["player_id", "activity"]
    median = lambda x: F.percentile_approx(x, 0.5, 10_000)
    sessions = (wearable_rows(tables).filter("activity is not null").groupBy(*SESSION, "activity")
                .agg(F.sum("total_distance").alias("total_distance")).filter("total_distance is not null"))
    usual = sessions.groupBy(*own).agg(F.count("*").alias("sessions"), median("total_distance").alias("usual_distance")).filter(F.col("sessions") >= least)
    apart = sessions.join(usual, own).withColumn("difference", F.col("total_distance") - F.col("usual_distance"))
    spreads = apart.groupBy(*own).agg(median(F.abs("difference")).alias("spread")).filter("spread > 0")
    return apart.join(spreads, own).filter(F.abs("difference") > times * F.col("spread")).select(
        *SESSION, "activity", "sessions", "total_distance", "usual_distance", "spread", (F.col("difference") / F.col("spread")).alias("times_spread"))


def training_spells(tables: FeedTables, longest_break: int = LONGEST_BREAK) -> DataFrame:
    """Spells in which a player never went more than ``longest_break`` days without a session, and
    the days away before each (none before the first). Rows are reduced to one a player and
    day before they are put in order."""
    rows = join_dimensions(delivered_once(tables).wearable_periods, dimensions(tables), offsets=False)
    past = Window.partitionBy("player_id").orderBy("session_date")
    away = F.date_diff("session_date", F.lag("session_date").over(past)) - 1
    days = rows.select("player_id", "session_date").distinct().withColumn("away", away)
    days = days.withColumn("spell", F.count_if(F.col("away") > longest_break).over(past))
    return days.groupBy("player_id", "spell").agg(
        F.min("session_date").alias("spell_start"), F.max("session_date").alias("spell_end"), F.count("*").alias("session_days"),
        F.min_by("away", "session_date").cast("long").alias("days_away_before")).drop("spell")


def return_to_play(tables: FeedTables) -> DataFrame:
    """Spells of rehab per player, and the first individual, team and match dates after them.

    Attendance counts, so excluded rows do too. Rows are reduced to one a player and day first;
    a spell then is all days up to the next date with the team.
    """
    name = F.col("exercise_name")
    feeds = (tables.positioning.select("player_id", "session_date", classify_activity(F.col("session_kind"), name, F.col("remark")).alias("activity"), name),
             tables.wearable_periods.select("player_id", "session_date", "activity", F.col("period_name").alias("exercise_name")),
             tables.external_load.select("player_id", "session_date", "activity", "exercise_name"))
    activity = F.col("activity")
    with_team = activity.isin(MATCH, FRIENDLY) | ((activity == TEAM_TRAINING) & name.isNotNull() & ~name.isin(*NON_TEAM_PERIODS))
    seen = {"rehab": activity == REHAB, "team": with_team, "alone": activity == INDIVIDUAL_TRAINING, "match": activity == MATCH}
    days = reduce(DataFrame.unionAll, feeds).groupBy("player_id", "session_date").agg(*(F.coalesce(F.bool_or(x), F.lit(False)).alias(n) for n, x in seen.items()))
    days = days.withColumn("team", F.col("team") & ~F.col("rehab"))
    date = F.col("session_date")
    on = lambda what: F.when(F.col(what), date)
    past = Window.partitionBy("player_id").orderBy("session_date")
    coming = past.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # A date with the team ends the spell before it.
    days = days.select("*", (F.count_if("team").over(past) - F.col("team").cast("long")).alias("spell"),
                       F.min(on("match")).over(coming).alias("next_match"), F.min(on("rehab")).over(coming).alias("next_rehab"))
    days = days.withColumn("started", F.max("rehab").over(Window.partitionBy("player_id", "spell").orderBy("session_date")))
    in_time = F.col("team") & (F.col("next_rehab").isNull() | (F.col("next_match") < F.col("next_rehab")))
    spells = days.groupBy("player_id", "spell").agg(
        F.min(on("rehab")).alias("rehab_start"), F.max(on("rehab")).alias("rehab_end"), F.count_if("rehab").alias("rehab_days"),
        F.min(F.when(F.col("alone") & F.col("started") & ~F.col("team"), date)).alias("individual_start"),
        F.max(on("team")).alias("team_return"), F.max(F.when(in_time, F.col("next_match"))).alias("match_return"))
    return spells.filter("rehab_days > 0").drop("spell").withColumn("days_out", F.date_diff("team_return", "rehab_start").cast("long"))
