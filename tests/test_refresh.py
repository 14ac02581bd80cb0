"""The refreshed report equals one computed from all rows, and the changes lead to it."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pitchload.jobs import report as jobs
from pitchload.plans import refresh
from pitchload.plans.report import player_load_report
from pitchload.schemas import REPORT_COLUMNS
from pitchload.sources.sinks import new_location, shared_workspace
from pitchload.sources.tables import FeedTables


def rows(df) -> Counter:
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*REPORT_COLUMNS).collect())


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_refreshed_report_equals_a_new_one(spark, data_dir, copy):
    source = os.path.join(data_dir, copy)
    tables = FeedTables.from_parquet_dir(spark, source)
    changes = jobs.refresh_load_report(spark, source)
    early, late = refresh.split_by_arrival(tables, jobs.LATE_SINCE)
    assert all(getattr(early, name).count() + getattr(late, name).count() == getattr(tables, name).count() for name in refresh.ARRIVED)
    old, new = rows(player_load_report(early)), rows(player_load_report(tables))
    assert changes.columns == ["change", *REPORT_COLUMNS]
    assert rows(spark.table(jobs.REFRESHED_TABLE)) == new
    removed, added = (rows(changes.filter(f"change = '{kind}'")) for kind in ("removed", "added"))
    assert removed == old - new and added == new - old and added


def test_refreshing_touches_only_months_with_late_rows(spark, data_dir):
    tables = FeedTables.from_parquet_dir(spark, os.path.join(data_dir, "sf0.001"))
    base = new_location(shared_workspace(spark), "refresh_test")
    refresh.store_report(spark, player_load_report(tables), "refresh_test", base)
    places = lambda: {r.file.rsplit("/", 2)[1]: r.file for r in spark.sql("SELECT DISTINCT input_file_name() AS file FROM refresh_test").collect()}
    before, day = places(), tables.wearable_periods.selectExpr("max(session_date) AS d").first().d
    late = tables.with_tables(**{name: getattr(tables, name).filter(f"session_date = '{day}'") for name in refresh.ARRIVED})
    assert refresh.refresh_report(spark, "refresh_test", tables, late, base).count() == 0
    after = places()
    assert {month for month in before if before[month] != after[month]} == {f"report_month={day:%Y-%m}"}
