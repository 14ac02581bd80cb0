"""Hand-computed cases for the column rules, on small rows built here (with NULLs,
non-ASCII text and stray spaces among them)."""

import pytest
from pyspark.sql import functions as F

from pitchload import functions as rules

MARKER = "Club"


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def evaluate(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_positioning_exercise_name(spark):
    rows = [("Club - Rivals", "First half"), ("w-up extra", None), ("extra run", None), ("run individueel", None),
            ("individueel run", None), ("rehab", None), ("(3) Rondo 5v2", None), ("Extra", None), (None, "x"),
            ("(12)   Partijvorm", None), ("Héél (1) drill", None)]
    out = evaluate(spark, rows, "name string, part string",
                   rules.positioning_exercise_name(F.col("name"), F.col("part"), MARKER))
    assert out == ["First half", "W-up", "Extra", "Individueel", "individueel run", "Individueel", "Rondo 5v2",
                   "Extra", None, "Partijvorm", "drill"]


def test_exercise_part_swap(spark):
    rows = [("Club - Rivals", "First half"), ("Rondo", "Deel 1"), (None, "Deel 2"), ("club - x", "y")]
    out = evaluate(spark, rows, "name string, part string", rules.exercise_part(F.col("name"), F.col("part"), MARKER))
    assert out == ["Club - Rivals", "Deel 1", "Deel 2", "y"]


def test_wearable_exercise_name(spark):
    rows = [("Club - X", "1e helft", "WD"), ("Rondo", None, "RH"), ("Extra", None, "RH"), (None, None, "IT"),
            ("run Individueel", None, "TR"), ("individueel", None, "TR"), ("Rondo", None, None)]
    out = evaluate(spark, rows, "p string, r string, a string",
                   rules.wearable_exercise_name(F.col("p"), F.col("r"), F.col("a"), MARKER))
    assert out == ["1e helft", "Individueel", "Extra", None, "Individueel", "individueel", "Rondo"]


def test_strip_prefix_and_number(spark):
    df = one_column(spark, ["(3) Rondo", "(12) Pass", "Rondo", " (3) x", None, "(a) b", "Rondo "])
    out = df.select(rules.strip_exercise_prefix(F.col("x")).alias("s"), rules.exercise_number(F.col("x")).alias("n")).collect()
    assert [(r.s, r.n) for r in out] == [("Rondo", "3"), ("Pass", "1"), ("Rondo", None), ("x", None),
                                         (None, None), ("b", None), ("Rondo ", None)]


def test_split_remark(spark):
    df = one_column(spark, ["a;b;c", "a;b", "a", "a;b;c;d", None, ";;", " a ; b ;c "])
    parts = rules.split_remark(F.col("x"))
    out = df.select(parts["exercise_qualifier"], parts["pitch_size"], parts["comment"]).collect()
    assert [tuple(r) for r in out] == [("a", "b", "c"), ("a", None, None), (None, None, None), ("a", "b", "d"),
                                       (None, None, None), ("", "", ""), (" a ", " b ", "c ")]


def test_classify_activity(spark):
    rows = [("Match", None, None), ("Test match", "x", None), (None, "individueel", "RH IT"),
            (None, "individueel", "IT"), (None, "rehab loop", None), (None, None, None), ("Training", "Individueel", "RH")]
    out = evaluate(spark, rows, "k string, n string, r string",
                   rules.classify_activity(F.col("k"), F.col("n"), F.col("r")))
    assert out == ["WD", "OEF", "RH", "IT", "RH", "TR", "TR"]


def test_player_display_name(spark):
    rows = [("J", "Doe"), (None, "Doe"), ("J.P", "van Dijk  "), ("É", None)]
    out = evaluate(spark, rows, "i string, l string", rules.player_display_name(F.col("i"), F.col("l")))
    assert out == ["J. Doe", None, "J.P. van Dijk  ", None]


@pytest.mark.parametrize(("text", "minutes"), [
    ("01:30:30", 90.5), ("25:00:00", 1500.0), ("00:00:30.5", 0.5), ("bad", None), ("", None), (None, None),
    ("1:05", None), (" 0:01:00", None), ("0:01:00 ", None), ("0:1:00", None), ("123:00:00", 7380.0), ("n/a", None),
])
def test_duration_minutes(spark, text, minutes):
    assert evaluate(spark, [(text,)], "x string", rules.duration_minutes(F.col("x"))) == [minutes]


def test_hr_zones_from_seconds(spark):
    rows = [(60.0, 60.0, 60.0, 120.0, 30.0, 90.0), (60.0, None, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, ", ".join(f"s{k} double" for k in range(6)))
    zones = rules.hr_zones_from_seconds([F.col(f"s{k}") for k in range(6)])
    out = [tuple(r) for r in df.select(*zones.values()).collect()]
    assert out == [(3.0, 2.0, 2.0, 2.0, 0.5, 1.5), (None, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_hr_zones_from_durations(spark):
    rows = [("0:01:00", "0:01:00", "0:01:00", "0:02:00", "0:00:30", "0:01:30"), (None, "0:01:00", "x", "0:00:00", "0:00:00", "0:00:00")]
    df = spark.createDataFrame(rows, ", ".join(f"b{k} string" for k in range(6)))
    zones = rules.hr_zones_from_durations([F.col(f"b{k}") for k in range(6)])
    out = [tuple(r) for r in df.select(*zones.values()).collect()]
    assert out == [(3.0, 2.0, 2.0, 2.0, 0.5, 1.5), (None, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_speed_zones_keep_nulls(spark):
    rows = [(1.0, 2.0, 3.0, 4.0, 10.0, 5.0), (1.0, 2.0, 3.0, 4.0, 20.0, None)]
    df = spark.createDataFrame(rows, ", ".join(f"b{k} double" for k in range(6)))
    zones = rules.speed_zones([F.col(f"b{k}") for k in range(6)])
    out = [r[0] for r in df.select(zones["high_intensity_distance"]).collect()]
    assert out == [15.0, None]


def test_acceleration_counts(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6), (1, None, 3, 4, 5, 6)], "a1 long, a2 long, a3 long, d1 long, d2 long, d3 long")
    counts = rules.acceleration_counts([F.col("a1"), F.col("a2"), F.col("a3")], [F.col("d1"), F.col("d2"), F.col("d3")])
    assert [tuple(r) for r in df.select(*counts.values()).collect()] == [(5, 7, 9), (5, None, 9)]


def test_relative_hr_speed_and_error_flag(spark):
    rows = [(150.0, 200.0, 10.0, 1, 0), (150.0, 0.0, None, None, 0), (None, 200.0, 0.0, 0, None), (150.0, None, 1.0, 1, None)]
    df = spark.createDataFrame(rows, "hr double, pmax double, ms double, fault long, ex long")
    out = df.select(rules.relative_hr(F.col("hr"), F.col("pmax")), rules.speed_kmh(F.col("ms")),
                    rules.hr_error_flag(F.col("fault"), F.col("ex"))).collect()
    assert [tuple(r) for r in out] == [(75.0, 36.0, 1), (None, None, 0), (None, 0.0, None), (None, 3.6, 1)]
