"""Load monitoring against plain Python over the detail rows, header cleaning of stored
spreadsheets, and publishing from catalog tables."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, pstdev

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from pitchload.jobs import monitoring, report
from pitchload.operators.enrich import DIMENSION_KEYS
from pitchload.plans.monitoring import delivered_once, smoothed
from pitchload.plans.report import branch, dimensions
from pitchload.sources.tables import FeedTables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def feeds(spark, folder):
    """Detail rows of each feed, rows delivered again left out."""
    once = delivered_once(FeedTables.from_parquet_dir(spark, folder))
    return {name: branch(once, name, dimensions(once)).collect() for name in ("positioning_load", "wearable_load", "external_load_report")}


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_weekly_load(spark, folder, feeds):
    weeks = defaultdict(lambda: defaultdict(list))
    for feed, rows in feeds.items():
        for r in rows:
            weeks[(r.player_id, *r.session_date.isocalendar()[:2])][feed].append(r)
    found = monitoring.weekly_load_summary(spark, folder).collect()
    assert len(found) == len(weeks)
    for r in found:
        own = weeks[r.player_id, r.iso_year, r.iso_week]
        slots = lambda *codes: len({(x.session_date, x.day_part) for rows in own.values() for x in rows if not codes or x.activity in codes})
        assert (r.sessions, r.training_sessions, r.match_sessions) == (slots(), slots("TR"), slots("WD"))
        assert r.wearable_total_distance == pytest.approx(total(x.total_distance for x in own["wearable_load"]))
        assert r.external_duration_min == pytest.approx(total(x.duration_min for x in own["external_load_report"]))


def test_acute_and_chronic_distance(spark, folder, feeds):
    days = defaultdict(lambda: defaultdict(float))
    for r in feeds["wearable_load"]:
        days[r.player_id][r.session_date] += r.total_distance or 0
    dates = {r.session_date for r in spark.read.parquet(f"{folder}/match_calendar.parquet").select("session_date").collect()}
    found = monitoring.acute_chronic_load_ratio(spark, folder).collect()
    assert len(found) == sum(min(own) <= d <= max(own) for own in days.values() for d in dates)
    for r in found:
        acute, chronic = (sum(days[r.player_id].get(r.session_date - timedelta(k), 0) for k in range(n)) for n in (7, 28))
        assert (r.acute_distance, r.chronic_distance) == pytest.approx((acute, chronic))
        assert r.ratio == (pytest.approx(acute / chronic) if chronic else None)


def test_smoothed_load(spark, folder):
    daily = {(r.player_id, r.session_date): r.acute_distance for r in monitoring.acute_chronic_load_ratio(spark, folder).collect()}
    found = monitoring.smoothed_load_ratio(spark, folder).collect()
    assert {(r.player_id, r.session_date) for r in found} == set(daily) and len(found) == len(daily)
    for r in found:
        assert r.ratio == (pytest.approx(r.acute_mean / r.chronic_mean) if r.chronic_mean else None)
        assert r.acute_mean >= 0 and (r.acute_mean > 0 or daily[r.player_id, r.session_date] == 0)


def test_smoothed_means_over_a_long_history(spark):
    # made-up loads of two players, one with a break longer than a block
    loads = {1: [float(i * 37 % 11) for i in range(3000)], 2: [5000.0] + [0.0] * 1500 + [3.0, 0.0, 8.0]}
    df = spark.createDataFrame([(p, i, x) for p, own in loads.items() for i, x in enumerate(own)], "player_id long, day_number int, load double")
    found = smoothed(df, "load", {"week": 7, "month": 28}).toPandas().sort_values(["player_id", "day_number"])
    for player, own in loads.items():
        rows = found[found.player_id == player]
        for name, span in (("week", 7), ("month", 28)):
            assert rows[name].tolist() == pytest.approx(pd.Series(own).ewm(span=span).mean().tolist(), rel=1e-9, abs=1e-20)


def test_training_strain(spark, folder, feeds):
    sessions = defaultdict(list)
    for r in feeds["wearable_load"]:
        sessions[r.player_id, r.session_date, r.day_part].append(r)
    weeks = defaultdict(lambda: [0.0] * 7)
    for (player, date, _), rows in sessions.items():
        minutes, rpe = total(r.duration_min for r in rows), rows[0].rpe
        year, week, day = date.isocalendar()
        weeks[player, year, week][day - 1] += minutes * rpe if minutes is not None and rpe is not None else 0
    found = monitoring.weekly_training_strain(spark, folder).collect()
    assert len(found) == len(weeks) and sum(r.sessions for r in found) == len(sessions)
    for r in found:
        loads = weeks[r.player_id, r.iso_year, r.iso_week]
        monotony = fmean(loads) / pstdev(loads) if len(set(loads)) > 1 else None
        assert (r.weekly_load, r.monotony) == pytest.approx((sum(loads), monotony))


def test_match_day_profile(spark, folder, feeds):
    days = defaultdict(list)
    for r in feeds["wearable_load"]:
        if r.days_before_match is not None:
            days[r.team_id, r.days_before_match, r.player_id, r.session_date].append(r.total_distance)
    loads = defaultdict(list)
    for (team, before, *_), distances in days.items():
        loads[team, before].append(total(distances))
    found = monitoring.match_day_load_profile(spark, folder).collect()
    assert {(r.team_id, r.days_before_match): r.player_days for r in found} == {k: len(v) for k, v in loads.items()}
    for r in found:
        known = [x for x in loads[r.team_id, r.days_before_match] if x is not None]
        assert r.mean_total_distance == (pytest.approx(fmean(known)) if known else None)
        assert r.days_before_match or r.pct_of_match_day in (None, pytest.approx(100))


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_rejected_and_reported_rows_add_up(spark, data_dir, copy):
    feeds = FeedTables.from_parquet_dir(spark, os.path.join(data_dir, copy))
    known = {name: {r[0] for r in getattr(feeds, name).select(key).collect()} for name, key in DIMENSION_KEYS.items()}
    found = monitoring.rejected_feed_rows(spark, os.path.join(data_dir, copy)).collect()
    branches = {"positioning": "positioning_load", "wearable_periods": "wearable_load", "external_load": "external_load_report"}
    for name, kept in branches.items():
        own = [r for r in found if r.table_name == name]
        assert len(own) + branch(feeds, kept, dimensions(feeds)).count() == getattr(feeds, name).count()
        for r in own:
            missing = (r.player_id not in known["players"], r.team_id not in known["teams"], r.session_date not in known["match_calendar"])
            reasons = (r.unknown_player, r.unknown_team, r.unknown_date)
            assert reasons == (missing if name != "external_load" else (False, False, True))
            assert r.excluded or any(reasons)
        expect = {"positioning": "exclude_flag <> 0", "wearable_periods": "exclude_flag not in (0, 2)", "external_load": "false"}[name]
        assert sum(r.excluded for r in own) == getattr(feeds, name).filter(expect).count()


def test_report_is_published_from_tables(spark, folder):
    key = lambda df: sorted(map(repr, map(tuple, df.collect())))
    found = report.publish_load_report(spark, folder)
    expect = report.player_load_report(spark, folder)
    assert found.dtypes == expect.dtypes and found.count() == expect.count()
    assert key(found.select("player_id", "exercise_name", "total_distance", "rpe").distinct()) == key(expect.select("player_id", "exercise_name", "total_distance", "rpe").distinct())
    assert [c.name for c in spark.catalog.listColumns("club_positioning") if c.isPartition] == ["player_id"]
    with pytest.raises(AnalysisException):
        report.publish_from_tables(spark, {"players": "no_such_table"}, "club_load_report")
