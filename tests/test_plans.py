"""Physical plans of the report: native expressions only, no Cartesian product,
filters reach the Parquet scans, only dimensions in use are checked and the four
kinds of totals share one aggregation."""

from __future__ import annotations

import os
import re

import pytest
from pitchload.operators.enrich import DimensionKeyError
from pitchload.plans import monitoring, report
from pitchload.plans.totals import ALL_KINDS, load_totals
from pitchload.settings import DEFAULT_SETTINGS
from pitchload.sources.tables import FeedTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return FeedTables.from_parquet_dir(spark, os.path.join(data_dir, "sf0.001"))


def test_report_plan_has_no_python_or_cartesian_steps(tables):
    plan = plan_text(report.player_load_report(tables))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan


def test_quality_filter_reaches_the_wearable_scan(tables):
    dims = report.dimensions(tables)
    plan = plan_text(report.branch(tables, "wearable_load", dims))
    assert "PushedFilters: [Or(IsNull(exclude_flag),In(exclude_flag, [0,2]))" in plan


def test_only_used_dimensions_are_checked(tables):
    repeated = tables.with_tables(players=tables.players.unionAll(tables.players))
    assert report.dimensions(repeated, used=("match_calendar",))
    with pytest.raises(DimensionKeyError):
        report.dimensions(repeated)


def test_quality_filter_reaches_the_scan_of_the_totals(tables):
    plan = plan_text(load_totals(tables.wearable_periods, report.dimensions(tables), DEFAULT_SETTINGS, ALL_KINDS))
    assert "IsNull(exclude_flag)" in plan or "EqualTo(exclude_flag,0)" in plan


def test_totals_share_one_scan_and_one_aggregation(tables):
    dims = report.dimensions(tables)
    plan = plan_text(load_totals(tables.wearable_periods, dims, DEFAULT_SETTINGS, ALL_KINDS))
    assert plan.count("FileScan parquet") - plan.count("players.parquet") - plan.count("teams.parquet") \
        - plan.count("match_calendar.parquet") == 1
    assert plan.count("Generate explode") == 1


def test_branches_are_counted_in_one_pass(tables):
    plan = plan_text(report.branch_counts(tables))
    assert 1 <= plan.count("wearable_periods.parquet") <= 3


def test_all_report_rows_share_one_shuffle(spark, tables):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_text(report.player_load_report(tables)), plan_text(report.branch_counts(tables))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    for plan in plans:
        assert not re.search(r"Exchange hashpartitioning\([^)]*high_intensity_distance", plan)


def test_totals_are_summed_where_the_report_rows_lie(tables):
    for df in (report.player_load_report(tables), report.branch_counts(tables)):
        plan = plan_text(df)
        assert "hashpartitioning(totals_kind" not in plan
        assert plan.count("REPARTITION_BY_COL") == 3  # detail, wearable rows of the totals, external


def test_quality_filter_reaches_the_scans_of_load_monitoring(tables):
    for plan in map(plan_text, (monitoring.acute_chronic_load_ratio(tables), monitoring.match_day_load_profile(tables))):
        scans = [line for line in plan.splitlines() if "wearable_periods.parquet" in line]
        assert scans and all("In(exclude_flag, [0,2])" in line for line in scans)
