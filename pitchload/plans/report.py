"""The player-load report: every detail row and every total in one 54-column table.

Plan shape: the two detail feeds share one context join, the four kinds of totals
share one aggregation, external rows need only the calendar, and a single
``distinct`` over the union removes duplicates within and across branches. Each
branch is shuffled once, by player and day: totals are summed, context is joined and
duplicates are removed where the rows then lie.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchload.operators.enrich import DIMENSION_KEYS, Dimensions, prepare_dimensions
from pitchload.operators.setops import replicate_rows, spread_for_copies, union_distinct
from pitchload.operators.windows import DAY_KEYS
from pitchload.plans.branches import POSITIONING_SYSTEM, detail_load, external_load_report, positioning_load, wearable_load
from pitchload.plans.totals import ALL_KINDS, EXERCISE, FRIENDLY_PERIOD, KIND, MATCH_PERIOD, TRAINING_SESSION, load_totals
from pitchload.schemas import FACT_TABLES, REPORT_COLUMNS
from pitchload.settings import DEFAULT_SETTINGS, ReportSettings
from pitchload.sources.tables import FeedTables

BRANCHES = (
    "positioning_load",
    "wearable_load",
    "training_session_totals",
    "match_totals",
    "friendly_totals",
    "exercise_totals",
    "external_load_report",
)


def dimensions(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS,
               used: Collection[str] = tuple(DIMENSION_KEYS)) -> Dimensions:
    """Dimensions of a bundle, with the keys of those in ``used`` checked in one small job;
    raises on NULL or repeated keys."""
    return prepare_dimensions(tables.players, tables.teams, tables.match_calendar, settings, used)


def branch(tables: FeedTables, name: str, dims: Dimensions, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One branch of the report run on its own; repeated input rows repeat."""
    if name == "positioning_load":
        return positioning_load(tables, dims, settings)
    if name == "wearable_load":
        return wearable_load(tables, dims, settings)
    if name == "external_load_report":
        return external_load_report(tables, dims)
    kinds = {k.name: k for k in (TRAINING_SESSION, MATCH_PERIOD, FRIENDLY_PERIOD, EXERCISE)}
    if name in kinds:
        return load_totals(tables.wearable_periods, dims, settings, [kinds[name]])
    raise KeyError(f"unknown report branch {name!r}")


def _lying_by_day(*dfs: DataFrame) -> DataFrame:
    """Stack DataFrames with all rows dealt out by player and day. Spark leaves out the shuffle
    of one that is dealt out so already."""
    return reduce(DataFrame.unionByName, (df.repartition(*DAY_KEYS) for df in dfs))


def player_load_report(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS,
                       dims: Dimensions | None = None, many_copies: bool = False) -> DataFrame:
    """The distinct union of all seven branches over the same inputs. With ``many_copies`` of
    each input row, detail rows are made distinct before they are shuffled for their context,
    and rows are summed in part before they are shuffled for their totals."""
    dims = dims or dimensions(tables, settings)
    totals = load_totals(tables.wearable_periods, dims, settings, ALL_KINDS, by_day=not many_copies)
    finished = _lying_by_day(totals, external_load_report(tables, dims))
    return union_distinct(detail_load(tables, dims, settings, finished, many_copies))


def player_slice(tables: FeedTables, player: int | None, first_day: str, last_day: str,
                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report rows of one player between two dates, both included. Facts stored by player
    are only read in that player's folders; nothing is written.

    Every report row takes player and date from its own source rows, and every total and
    day-level figure is per player and date, so filtering the facts first gives exactly
    the slice of the full report.
    """
    in_slice = (F.col("player_id") == F.lit(player)) & F.col("session_date").between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    sliced = tables.with_tables(**{name: getattr(tables, name).filter(in_slice) for name in FACT_TABLES})
    return player_load_report(sliced, settings)


def union_detail_branches(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The two detail branches as one set of report rows."""
    return detail_load(tables, dimensions(tables, settings), settings).distinct()


def replicated_tables(tables: FeedTables, copies: int) -> FeedTables:
    """The bundle with every fact table replicated ``copies`` times; dimensions once."""
    return tables.with_tables(**{name: replicate_rows(spread_for_copies(getattr(tables, name), copies), copies)
                                 for name in FACT_TABLES})


def tagged_branches(tables: FeedTables, dims: Dimensions, settings: ReportSettings) -> DataFrame:
    """Rows of all branches, repeats kept, with the name of the branch in ``branch``."""
    detail = F.when(F.col("system") == F.lit(POSITIONING_SYSTEM), F.lit("positioning_load")).otherwise(F.lit("wearable_load"))
    totals = load_totals(tables.wearable_periods, dims, settings, with_kind=True, by_day=True).withColumnRenamed(KIND, "branch")
    external = external_load_report(tables, dims).withColumn("branch", F.lit("external_load_report"))
    return detail_load(tables, dims, settings, _lying_by_day(totals, external)).withColumn("branch", F.coalesce("branch", detail))


def branch_counts(tables: FeedTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row count of each branch on its own and of the deduplicated report.

    Rows are grouped by all report columns, counting for each branch how many it gives:
    the groups are the report's rows, and the sums are the branches'.
    """
    rows = tagged_branches(tables, dimensions(tables, settings), settings)
    distinct = rows.groupBy(*REPORT_COLUMNS).agg(*(F.count_if(F.col("branch") == F.lit(name)).alias(f"rows_{name}") for name in BRANCHES))
    return distinct.agg(*(F.coalesce(F.sum(f"rows_{name}"), F.lit(0)).alias(name) for name in BRANCHES),
                        F.count(F.lit(1)).alias("player_load_report")).unpivot([], [*BRANCHES, "player_load_report"], "branch", "row_count")
