"""Table jobs: stored tables round-trip exactly, creation refuses existing names,
replacement is idempotent and layouts put each player in its own folder with
non-overlapping time ranges per file."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pitchload.schemas import INPUT_SCHEMAS, TEAMS
from pitchload.sources import sinks
from pitchload.sources.tables import FeedTables, read_team_register


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def inputs(spark, source):
    return FeedTables.from_parquet_dir(spark, source)


def local_path(location: str) -> str:
    return location.removeprefix("file:")


def test_create_table_once_refuses_existing_name(spark, inputs):
    base = sinks.new_location(sinks.shared_workspace(spark), "once")
    first = sinks.create_table_as(spark, inputs.rpe_answers, "rpe_once_test", base)
    assert bag(first) == bag(inputs.rpe_answers)
    with pytest.raises(sinks.TableExistsError):
        sinks.create_table_as(spark, inputs.readiness_answers, "rpe_once_test", base + "-2")
    assert bag(spark.table("rpe_once_test")) == bag(inputs.rpe_answers)


def test_replace_table_is_idempotent(spark, inputs):
    base = sinks.shared_workspace(spark)
    sinks.replace_table(spark, inputs.readiness_answers, "replace_test", base)
    again = sinks.replace_table(spark, inputs.readiness_answers, "replace_test", base)
    assert bag(again) == bag(inputs.readiness_answers)
    # a table may be replaced by a result computed from itself
    current = spark.table("replace_test")
    replaced = sinks.replace_table(spark, current.filter(F.col("readiness_score").isNotNull()), "replace_test", base)
    assert replaced.count() == inputs.readiness_answers.filter(F.col("readiness_score").isNotNull()).count()


def test_cluster_by_time_files_do_not_overlap(spark, inputs):
    target = sinks.new_location(sinks.shared_workspace(spark), "cluster_test")
    sinks.write_partitioned(inputs.wearable_periods, target, "player_id", "loaded_at", partitions=8)
    copy = sinks.read_parquet(spark, target, INPUT_SCHEMAS["wearable_periods"])
    assert bag(copy) == bag(inputs.wearable_periods)
    folders = glob.glob(os.path.join(local_path(target), "player_id=*"))
    assert len(folders) == inputs.wearable_periods.select("player_id").distinct().count()
    for folder in folders:
        ranges = []
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            times = pq.read_table(path, columns=["loaded_at"]).column("loaded_at").to_pylist()
            ranges.append((min(times), max(times)))
        ranges.sort()
        for (_, end), (start, _) in zip(ranges, ranges[1:]):
            assert end < start, folder


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(1_200).selectExpr("id % 600 AS player_id", "id AS at")
    sinks.write_partitioned(rows, f"{tmp_path}/copy", "player_id", "at")
    sinks.compact_files(rows, f"{tmp_path}/compact", "player_id", "at", rows_per_file=10)
    for name in ("copy", "compact"):
        files = glob.glob(f"{tmp_path}/{name}/player_id=*/*.parquet")
        assert len({os.path.basename(f).split("-")[1] for f in files}) >= 5 and len(files) < 620
        assert bag(sinks.read_parquet(spark, f"{tmp_path}/{name}", rows.schema)) == bag(rows)


def test_player_folders_hold_nothing_but_their_file(spark, tmp_path):
    rows = spark.range(60).selectExpr("id % 20 AS player_id", "id AS at")
    sinks.write_partitioned(rows, f"{tmp_path}/copy", "player_id", "at", partitions=1)
    sinks.compact_files(rows, f"{tmp_path}/compact", "player_id", "at", rows_per_file=10)
    for name in ("copy", "compact"):  # files beside them cost as much time as they do
        assert [len(os.listdir(f)) for f in glob.glob(f"{tmp_path}/{name}/player_id=*")] == [1] * 20


def test_folders_have_the_names_that_spark_gives(spark, tmp_path):
    values = ["a/b", "50%", "x=1", "é {y}", "a b", "", None, "[z]^", "it's", 'q"', "~|<>"]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values * 2)], "name string, at long").coalesce(1).sort("name")
    sinks.write_parquet(rows, f"{tmp_path}/spark", ["name"])
    sinks.write_folders(rows, f"{tmp_path}/own", "name")
    names = {kind: {f for f in os.listdir(f"{tmp_path}/{kind}") if "=" in f} for kind in ("spark", "own")}
    assert names["own"] == names["spark"] and len(names["own"]) == 10
    assert bag(sinks.read_parquet(spark, f"{tmp_path}/own", rows.schema)) == bag(sinks.read_parquet(spark, f"{tmp_path}/spark", rows.schema))


def test_folders_in_a_store_that_is_no_local_disk(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.folders.link./out", f"file://{tmp_path}")
    rows = spark.range(40).selectExpr("id % 4 AS player_id", "id AS at")
    sinks.write_partitioned(rows, "viewfs://folders/out/copy", "player_id", "at")
    assert bag(sinks.read_parquet(spark, "viewfs://folders/out/copy", rows.schema)) == bag(rows)


def test_listing_many_folders_gives_the_setting_back(spark):
    before = spark.conf.get(sinks._LISTING)
    with pytest.raises(KeyError), sinks.listing_many_folders(spark):
        assert int(spark.conf.get(sinks._LISTING)) == sinks.LISTING_TASKS
        raise KeyError
    assert spark.conf.get(sinks._LISTING) == before


@pytest.mark.parametrize("limit", [5, 40, 1_000])
def test_compact_files_gives_each_player_the_fewest_files(spark, monkeypatch, data_dir, limit):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 300)
    feed = FeedTables.from_parquet_dir(spark, os.path.join(data_dir, "sf0.01")).wearable_periods
    busy = feed.filter("player_id % 5 = 0").withColumn("player_id", F.lit(-1).cast("long"))  # one player with a fifth of all rows
    feed = feed.unionByName(busy)
    target = sinks.new_location(sinks.shared_workspace(spark), "compact_test")
    sinks.compact_files(feed, target, "player_id", "loaded_at", rows_per_file=limit)
    assert bag(sinks.read_parquet(spark, target, INPUT_SCHEMAS["wearable_periods"])) == bag(feed)
    rows = {r.player_id: r["count"] for r in feed.groupBy("player_id").count().collect()}
    for player, count in rows.items():
        files = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{local_path(target)}/player_id={player}/*.parquet")]
        assert max(files) <= limit and len(files) == -(-count // limit)


def test_a_failed_replacement_keeps_the_table(spark, monkeypatch, inputs):
    base = sinks.shared_workspace(spark)
    sinks.replace_table(spark, inputs.rpe_answers, "kept_test", base)
    run = spark.sql

    def failing(statement, *args, **kwargs):
        if "_new_" in statement and "RENAME" in statement:
            raise RuntimeError("catalog is away")
        return run(statement, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="away"):
        patch.setattr(type(spark), "sql", lambda self, *args, **kwargs: failing(*args, **kwargs))
        sinks.replace_table(spark, inputs.rpe_answers.limit(1), "kept_test", base)
    assert bag(spark.table("kept_test")) == bag(inputs.rpe_answers)


def test_replacing_a_table_that_the_catalog_owns_keeps_its_rows(spark, inputs):
    inputs.teams.write.saveAsTable("owned_test")
    found = sinks.replace_table(spark, inputs.teams.limit(3), "owned_test", sinks.shared_workspace(spark))
    before = [t.name for t in spark.catalog.listTables() if t.name.startswith("owned_test_before_")]
    assert found.count() == 3 and bag(spark.table(before[0])) == bag(inputs.teams)


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_round_trip_keeps_spaces_nulls_and_text(spark, multi_line):
    # made-up team rows with awkward text for the round trip
    rows = [(1, "Under 21 ", "A", None, "x,y", 3), (2, 'Quote "q"', None, 5, "", None), (3, "Élan\nline" if multi_line else "Élan  line", "B", 1, None, 2)]
    teams = spark.createDataFrame(rows, TEAMS)
    target = sinks.new_location(sinks.shared_workspace(spark), "csv_test")
    sinks.write_csv(teams, target, single_file=True)
    assert len(glob.glob(os.path.join(local_path(target), "*.csv"))) == 1
    assert bag(sinks.read_csv_source(spark, target, TEAMS, multi_line=multi_line)) == bag(teams)
    assert multi_line or bag(read_team_register(spark, target)) == bag(teams)
