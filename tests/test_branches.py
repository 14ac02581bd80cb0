"""Report branches on tiny hand-built tables; expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchload.plans import report
from pitchload.schemas import INPUT_SCHEMAS, REPORT, REPORT_COLUMNS
from pitchload.sources.tables import FeedTables

DAY = dt.date(2024, 1, 10)
OTHER_DAY = dt.date(2024, 1, 11)  # not in the calendar below
LOADED = dt.datetime(2024, 1, 10, 20, 0)


def build(spark, **rows) -> FeedTables:
    defaults = {
        "players": [{"player_id": 1, "personal_max_hr": 200.0}, {"player_id": 2, "personal_max_hr": 0.0}],
        "teams": [{"team_id": 1, "team_name": "First"}, {"team_id": 4, "team_name": "Fourth "}],
        "match_calendar": [{"session_date": DAY, "team_1_days_before": 3, "team_1_days_after": 4,
                            "team_2_days_before": 1, "iso_week": 2, "season": "2023/24"}],
    }
    frames = {}
    for name, schema in INPUT_SCHEMAS.items():
        data = rows.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
    return FeedTables(**frames)


def wearable(**values):
    row = {"table_row_skey": 1, "session_date": DAY, "start_time": "10:00:00", "end_time": "11:00:00",
           "day_part": "AM", "team_id": 1, "player_id": 1, "period_number": 1, "period_name": "Rondo",
           "activity": "TR", "remark": "Part 1", "duration": "0:10:00", "total_distance": 100.0,
           "speed_band_5": 10.0, "speed_band_6": 5.0, "max_hr": 170.0, "mean_hr": 140.0,
           "loaded_at": LOADED, "file_name": "f", "is_processed": 1}
    row.update(values)
    return row


def positioning(**values):
    row = {"session_date": DAY, "recorded_at": LOADED, "start_time": "10:00:00", "day_part": "AM", "team_id": 1,
           "player_id": 1, "exercise_name": "(3) Rondo", "exercise_part": "Deel 1", "mean_hr": 150.0}
    row.update(values)
    return row


def run(tables, name):
    return report.branch(tables, name, report.dimensions(tables)).collect()


def test_every_branch_has_the_report_schema(spark):
    tables = build(spark, wearable_periods=[wearable()], positioning=[positioning()])
    dims = report.dimensions(tables)
    expected = [(f.name, f.dataType) for f in REPORT.fields]
    for name in report.BRANCHES:
        assert [(f.name, f.dataType) for f in report.branch(tables, name, dims).schema.fields] == expected, name
    assert [(f.name, f.dataType) for f in report.player_load_report(tables, dims=dims).schema.fields] == expected


def test_quality_flags(spark):
    flags = [None, 0, 1, 2]
    tables = build(spark, positioning=[positioning(exclude_flag=f) for f in flags],
                   wearable_periods=[wearable(table_row_skey=i, exclude_flag=f) for i, f in enumerate(flags)])
    assert len(run(tables, "positioning_load")) == 2
    assert len(run(tables, "wearable_load")) == 3


def test_team_training_periods_are_case_sensitive(spark):
    periods = ["individueel", "Individueel", None, "Extra", "herstel", " Extra"]
    tables = build(spark, wearable_periods=[wearable(table_row_skey=i, period_name=p, start_time=f"1{i}:00:00")
                                            for i, p in enumerate(periods)])
    rows = run(tables, "training_session_totals")
    assert sorted(r.start_time for r in rows) == ["11:00:00", "15:00:00"]


def test_offsets_and_unknown_dates(spark):
    tables = build(spark, wearable_periods=[wearable(team_id=1), wearable(team_id=4, table_row_skey=2),
                                            wearable(session_date=OTHER_DAY, table_row_skey=3)])
    rows = {r.team_id: r for r in run(tables, "wearable_load")}
    assert set(rows) == {1, 4}
    assert (rows[1].days_before_match, rows[1].days_after_match) == (3, 4)
    assert (rows[4].days_before_match, rows[4].days_after_match) == (None, None)


def test_rpe_per_half_day_keeps_row_count(spark):
    rpe = [{"answer_id": 1, "player_id": 1, "session_date": DAY, "day_part": "AM", "rpe": 4.0, "answered_at": LOADED},
           {"answer_id": 2, "player_id": 1, "session_date": DAY, "day_part": "AM", "rpe": 7.0, "answered_at": LOADED},
           {"answer_id": 3, "player_id": 1, "session_date": DAY, "day_part": "pm", "rpe": 9.0, "answered_at": LOADED}]
    ready = [{"answer_id": 1, "player_id": 1, "session_date": DAY, "readiness_score": 60.0, "answered_at": LOADED},
             {"answer_id": 2, "player_id": 1, "session_date": DAY, "readiness_score": None, "answered_at": LOADED}]
    tables = build(spark, wearable_periods=[wearable(), wearable(table_row_skey=2, day_part="PM")],
                   rpe_answers=rpe, readiness_answers=ready)
    rows = {r.day_part: r for r in run(tables, "wearable_load")}
    assert rows["AM"].rpe == 5.5 and rows["PM"].rpe is None
    assert rows["AM"].readiness_score == rows["PM"].readiness_score == 60.0


def test_group_heart_rate_means_and_relative_values(spark):
    parts = [wearable(table_row_skey=1, period_name="Club - Rivals", activity="WD", max_hr=180.0, mean_hr=140.0),
             wearable(table_row_skey=2, period_name="Club - Rivals", activity="WD", max_hr=160.0, mean_hr=120.0)]
    (row,) = run(build(spark, wearable_periods=parts), "match_totals")
    assert (row.mean_hr, row.relative_max_hr, row.relative_mean_hr) == (130.0, 90.0, 85.0)
    assert (row.exercise_name, row.exercise_part, row.start_time) == ("Whole Match", "Club - Rivals", None)


def test_flags_and_start_times_split_sessions_not_exercises(spark):
    parts = [wearable(table_row_skey=1, exclude_flag=None), wearable(table_row_skey=2, exclude_flag=0),
             wearable(table_row_skey=3, start_time="10:30:00", exclude_flag=0)]
    tables = build(spark, wearable_periods=parts)
    assert len(run(tables, "training_session_totals")) == 3
    (exercise,) = run(tables, "exercise_totals")
    assert exercise.duration_min == 30.0 and exercise.exercise_part == "Whole exercise"


def test_null_band_drops_out_of_high_intensity_sum(spark):
    parts = [wearable(table_row_skey=1, speed_band_5=10.0, speed_band_6=5.0),
             wearable(table_row_skey=2, speed_band_5=20.0, speed_band_6=None)]
    (row,) = run(build(spark, wearable_periods=parts), "exercise_totals")
    assert (row.distance_zone_5, row.distance_zone_6, row.high_intensity_distance) == (30.0, 5.0, 15.0)


def test_day_peak_counts_excluded_rows(spark):
    parts = [wearable(table_row_skey=1, max_hr=170.0, exclude_flag=0),
             wearable(table_row_skey=2, max_hr=190.0, exclude_flag=1)]
    (row,) = run(build(spark, wearable_periods=parts), "wearable_load")
    assert row.relative_max_hr == 95.0 and row.max_hr == 170.0


def test_zero_personal_maximum_gives_null_relative_values(spark):
    (row,) = run(build(spark, positioning=[positioning(player_id=2)]), "positioning_load")
    assert row.relative_mean_hr is None and row.relative_max_hr is None


def test_replication_multiplies_totals_not_details(spark):
    match = wearable(period_name="Club - Rivals", activity="WD", remark="1e helft", total_distance=100.0)
    tables = report.replicated_tables(build(spark, wearable_periods=[match]), 21)
    rows = report.player_load_report(tables).collect()
    assert sorted(r.total_distance for r in rows) == [100.0, 2100.0]


def test_external_rows_skip_quality_and_player_checks(spark):
    external = [{"id": 1, "session_date": DAY, "team_id": 2, "player_id": 999, "system": "EXT", "error_xy": 1,
                 "days_before_match": 42, "entered_at": LOADED, "total_distance": 5.0},
                {"id": 2, "session_date": OTHER_DAY, "team_id": 2, "player_id": 1, "system": "EXT",
                 "entered_at": LOADED}]
    (row,) = run(build(spark, external_load=external), "external_load_report")
    assert (row.player_id, row.position_error, row.days_before_match, row.rpe, row.readiness_score) == (999, 1, 1, None, None)


def test_report_removes_duplicates_across_and_within_branches(spark):
    tables = build(spark, positioning=[positioning(), positioning()],
                   wearable_periods=[wearable(), wearable()])
    dims = report.dimensions(tables)
    assert len(report.branch(tables, "positioning_load", dims).collect()) == 2
    rows = report.player_load_report(tables, dims=dims).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert sorted(r.system for r in rows) == ["CAT", "CAT", "CAT", "LPM"]


def test_repeated_dimension_keys_stop_the_report(spark):
    from pitchload.operators.enrich import DimensionKeyError

    tables = build(spark, teams=[{"team_id": 1, "team_name": "a"}, {"team_id": 1, "team_name": "b"}])
    with pytest.raises(DimensionKeyError):
        report.dimensions(tables)


def test_report_columns_are_in_order():
    assert len(REPORT_COLUMNS) == 54
    assert REPORT_COLUMNS[:5] == ("session_date", "start_time", "team_id", "team_name", "player_id")
    assert REPORT_COLUMNS[-2:] == ("rpe", "readiness_score")
