"""Column-level reshaping: renames, unsafe-name drops, header cleaning and the
final cast into the report schema. All are projections, so they add no stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchload.functions.headers import has_unsafe_characters, plain_names
from pitchload.schemas import REPORT


def map_columns(df: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns as they are plus ``mapping`` source -> new name."""
    keep = keep or []
    return df.select(*[F.col(c) for c in keep], *[F.col(src).alias(dst) for src, dst in mapping.items()])


def unsafe_columns(df: DataFrame) -> list[str]:
    """Names holding characters that break table creation (parentheses)."""
    return [c for c in df.columns if has_unsafe_characters(c)]


def drop_unsafe_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose names would break table creation."""
    return df.drop(*unsafe_columns(df))


def normalize_headers(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename spreadsheet headers to plain identifiers, values untouched.

    ``overrides`` maps a header to a chosen name instead of the rule's. Raises when
    two headers would end up with the same name.
    """
    overrides = overrides or {}
    mapping = plain_names([c for c in df.columns if c not in overrides])
    mapping.update(overrides)
    final = list(mapping.values())
    if len({n.lower() for n in final}) != len(final):
        raise ValueError("renamed headers collide")
    renames = {src: dst for src, dst in mapping.items() if src != dst}
    return df.withColumnsRenamed(renames) if renames else df


def header_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: ordinal (from 1), header and plain name."""
    mapping = plain_names(df.columns)
    rows = [(i + 1, header, mapping[header]) for i, header in enumerate(df.columns)]
    schema = "ordinal long, header string, plain_name string"
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, schema: T.StructType = REPORT, constants: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema`` in its order: existing columns are cast where
    their type differs, columns in ``constants`` take that value, and any other
    column is a typed NULL."""
    constants = constants or {}
    present = dict(df.dtypes)
    out = []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        if field.name in constants:
            value = constants[field.name].cast(kind)
        elif field.name in present:
            value = F.col(field.name) if present[field.name] == kind else F.col(field.name).cast(kind)
        else:
            value = F.lit(None).cast(kind)
        out.append(value.alias(field.name))
    return df.select(*out)
