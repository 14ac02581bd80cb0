"""Compare a Spark result with the reference SQL of its query, run by DuckDB over
the same Parquet files."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from pitchload.schemas import INPUT_SCHEMAS


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in INPUT_SCHEMAS:
            path = os.path.join(source_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, source_dir: str) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines."""
    columns, expected = duckdb_rows(sql, source_dir)
    problems = []
    if list(spark_df.columns) != columns:
        problems.append(f"columns differ: spark {spark_df.columns} sql {columns}")
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"{sum(extra.values())} unexpected, {sum(missing.values())} missing")
        for row in list(extra)[:2]:
            problems.append(f"  unexpected {row}")
        for row in list(missing)[:2]:
            problems.append(f"  missing    {row}")
    return problems
