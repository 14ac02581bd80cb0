"""The eight input tables of the report, loaded once and passed around together."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from pitchload.schemas import INPUT_SCHEMAS
from pitchload.sources.sinks import read_csv_source


class MissingColumnsError(ValueError):
    """An input lacks columns that its schema declares."""


@dataclass(frozen=True)
class FeedTables:
    """Bundle of the report's inputs as lazy DataFrames.

    Nothing is read until an action runs, so building a bundle is free; column
    pruning and filters of the jobs still reach each Parquet scan.
    """

    positioning: DataFrame
    wearable_periods: DataFrame
    external_load: DataFrame
    rpe_answers: DataFrame
    readiness_answers: DataFrame
    players: DataFrame
    teams: DataFrame
    match_calendar: DataFrame

    @classmethod
    def from_parquet_dir(cls, spark: SparkSession, path: str) -> FeedTables:
        """Read ``<path>/<table>.parquet`` for each input, with its declared schema."""
        return cls(**{name: read_parquet_table(spark, os.path.join(path, f"{name}.parquet"), name)
                      for name in INPUT_SCHEMAS})

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str] | None = None) -> FeedTables:
        """Read each input from the session catalog; ``names`` maps input -> table name."""
        names = names or {}
        return cls(**{name: scan_table(spark, names.get(name, name)).select(*schema.fieldNames())
                      for name, schema in INPUT_SCHEMAS.items()})

    def with_tables(self, **tables: DataFrame) -> FeedTables:
        """Copy of the bundle with some inputs swapped, e.g. replicated or re-laid-out facts."""
        return replace(self, **tables)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input from Parquet with the schema declared for ``name``. A declared column
    that the files lack is an error; otherwise it would read as NULL."""
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in INPUT_SCHEMAS[name].fieldNames() if c.lower() not in stored]
    if missing:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; identifiers are case-insensitive as in Spark SQL."""
    return spark.table(name)


def read_team_register(spark: SparkSession, path: str) -> DataFrame:
    """The team register from comma-separated files with a header, typed as ``teams``."""
    return read_csv_source(spark, path, INPUT_SCHEMAS["teams"])
