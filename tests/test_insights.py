"""Fitted exertion against a plain least-squares fit, and what outside researchers may see."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pitchload.jobs import insights
from pitchload.plans import profiles, sessions
from pitchload.plans.report import branch, dimensions
from pitchload.sources.tables import FeedTables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_expected_exertion_is_the_least_squares_fit(spark, folder):
    found = insights.expected_exertion(spark, folder).collect()
    players = sorted({r.player_id for r in found})
    levels = np.array([[float(r.player_id == p) for p in players] for r in found])
    loads = np.array([[r.duration_min, r.total_distance / 1000, r.high_intensity_distance / 1000] for r in found])
    fit = np.hstack([levels, loads])
    given = np.array([r.rpe for r in found])
    assert np.allclose([r.expected_rpe for r in found], fit @ np.linalg.lstsq(fit, given, rcond=None)[0], atol=1e-6)
    own = Counter(r.player_id for r in found)
    assert all(r.expected_rpe == pytest.approx(r.rpe) for r in found if own[r.player_id] == 1)


def test_weights_of_loads_that_follow_each_other(spark):
    # made-up sessions: the second load is twice the first, the third never changes
    rows = [(p, float(x), 2.0 * x, 5.0, 3.0 + p + x) for p in (1, 2) for x in range(6)]
    means = {p: [float(np.mean([r[i] for r in rows if r[0] == p])) for i in range(1, 5)] for p in (1, 2)}
    names = ("a", "b", "c", "rpe")
    df = spark.createDataFrame([(*r, *means[r[0]]) for r in rows], ["player_id", *names, *(f"mean_{n}" for n in names)])
    weights = sessions.shared_weights(df, "rpe", names[:3])
    assert weights[0] + 2 * weights[1] == pytest.approx(1) and weights[2] == 0


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_research_extract_hides_players_in_groups(spark, data_dir, copy):
    tables = FeedTables.from_parquet_dir(spark, os.path.join(data_dir, copy))
    dims = dimensions(tables)
    calendar = {r.session_date: (r.season, r.iso_week) for r in tables.match_calendar.collect()}
    rows = [(r.player_id, r.total_distance, (*calendar[r.session_date], r.activity), r.team_id)
            for name in ("positioning_load", "wearable_load", "external_load_report") for r in branch(tables, name, dims).collect()]
    players = defaultdict(set)
    for player, _, group, team in rows:
        players[group, team].add(player)
    rows = [(player, distance, group, team if len(players[group, team]) >= 5 else None) for player, distance, group, team in rows]
    players = defaultdict(set)
    for player, _, group, team in rows:
        players[group, team].add(player)
    expect = Counter((group, team, distance) for player, distance, group, team in rows if len(players[group, team]) >= 5)
    found = profiles.research_extract(tables, secret="made up for this test").collect()
    assert Counter(((r.season, r.iso_week, r.activity), r.team_id, r.total_distance) for r in found) == expect
    codes = defaultdict(set)
    for r in found:
        codes[r.season, r.iso_week, r.activity, r.team_id].add(r.player_code)
    assert min(map(len, codes.values())) >= 5
    assert {r.player_code for r in found}.isdisjoint(r.player_code for r in profiles.research_extract(tables).limit(50).collect())
