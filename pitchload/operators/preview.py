"""First rows of a result under a total order, for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` (default: every column), ascending
    with NULLs first. Spark plans this as a top-k: each task keeps its own best ``n``
    rows and only those reach the final merge, so no full sort happens."""
    columns = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)
