"""Load totals of the wearable feed: per training session, match, friendly and exercise.

The four totals are one aggregation with four settings (filter, extra grouping keys
and labels). When several are wanted together, each wearable row is tagged with the
kinds it belongs to and all kinds are aggregated in a single ``groupBy``: one scan of
the feed and one shuffle instead of four of each, with partial aggregation on the
map side so a hot player or team ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchload.functions.labels import FRIENDLY, MATCH
from pitchload.functions.metrics import relative_hr
from pitchload.operators.columns import conform
from pitchload.operators.enrich import Dimensions, join_dimensions
from pitchload.operators.filters import (
    STRICT_ALLOWED,
    WHOLE_EXERCISE,
    exercise_part_condition,
    filter_valid,
    match_period_condition,
    team_training_condition,
    valid_condition,
)
from pitchload.operators.measures import summed_measures, with_wearable_measures
from pitchload.operators.windows import DAY_KEYS
from pitchload.schemas import REPORT
from pitchload.settings import ReportSettings

# Every total groups by these; each kind adds its own keys.
COMMON_KEYS = ("session_date", "day_part", "player_id", "team_id", "activity")
KIND = "totals_kind"


@dataclass(frozen=True)
class TotalsKind:
    """One kind of total: which rows, which extra keys, which labels.

    A label of None means "the period name"; the others are fixed texts.
    """

    name: str
    extra_keys: tuple[str, ...]
    exercise_name: str | None
    exercise_part: str | None

    def condition(self, settings: ReportSettings) -> Column:
        rows = {
            "training_session_totals": team_training_condition(),
            "match_totals": match_period_condition(MATCH, settings.marker),
            "friendly_totals": match_period_condition(FRIENDLY, settings.marker),
            "exercise_totals": exercise_part_condition(),
        }[self.name]
        return valid_condition(STRICT_ALLOWED) & rows


TRAINING_SESSION = TotalsKind("training_session_totals", ("start_time", "exclude_flag"), "Whole Dataset", WHOLE_EXERCISE)
MATCH_PERIOD = TotalsKind("match_totals", ("period_name", "exclude_flag"), "Whole Match", None)
FRIENDLY_PERIOD = TotalsKind("friendly_totals", ("period_name", "exclude_flag"), "Whole Game", None)
EXERCISE = TotalsKind("exercise_totals", ("period_name", "exercise_qualifier", "pitch_size"), None, WHOLE_EXERCISE)
ALL_KINDS = (TRAINING_SESSION, MATCH_PERIOD, FRIENDLY_PERIOD, EXERCISE)


def _per_kind(kinds: Sequence[TotalsKind], value) -> Column:
    """A CASE over the kind tag; with a single kind, just that kind's value."""
    values = [value(k) for k in kinds]
    if len(kinds) == 1:
        return values[0]
    expr = F.when(F.col(KIND) == F.lit(kinds[0].name), values[0])
    for kind, v in zip(kinds[1:], values[1:], strict=True):
        expr = expr.when(F.col(KIND) == F.lit(kind.name), v)
    return expr


def _label(label: str | None) -> Column:
    return F.col("period_name") if label is None else F.lit(label)


def tagged_rows(wearable: DataFrame, kinds: Sequence[TotalsKind], settings: ReportSettings, by_day: bool = False) -> DataFrame:
    """Wearable rows with their per-row measures and a ``totals_kind`` tag; a row that
    belongs to two kinds (a training part is in its session and its exercise) appears
    once per kind, a row of no kind not at all. ``by_day`` shuffles them by player and day
    before they are tagged."""
    # Filtered before any clock text is parsed; the quality flag reaches the scan.
    used = reduce(or_, (k.condition(settings) for k in kinds))
    valid = filter_valid(wearable, STRICT_ALLOWED).filter(used)
    rows = with_wearable_measures(valid.repartition(*DAY_KEYS) if by_day else valid)
    if len(kinds) == 1:
        return rows.withColumn(KIND, F.lit(kinds[0].name))
    tags = F.array(*[F.when(k.condition(settings), F.lit(k.name)) for k in kinds])
    return rows.withColumn(KIND, F.explode(F.array_compact(tags)))


def load_totals(wearable: DataFrame, dims: Dimensions, settings: ReportSettings,
                kinds: Sequence[TotalsKind] = ALL_KINDS, with_kind: bool = False, by_day: bool = False) -> DataFrame:
    """Report rows of the requested kinds of totals; ``with_kind`` adds the name of each
    row's kind as ``totals_kind``. With ``by_day`` the wearable rows are
    shuffled by player and day, where their totals then stay.

    Keys a kind does not group by are NULL for it, so they never split its groups.
    Groups are aggregated first and joined to the dimensions afterwards; with unique
    dimension keys this drops exactly the groups of unknown players, teams and dates.
    """
    extra = sorted({key for k in kinds for key in k.extra_keys})
    keys = [F.col(c) for c in COMMON_KEYS]
    for key in extra:
        users = [k.name for k in kinds if key in k.extra_keys]
        column = F.col(key) if len(users) == len(kinds) else F.when(F.col(KIND).isin(*users), F.col(key))
        keys.append(column.alias(key))
    grouped = tagged_rows(wearable, kinds, settings, by_day).groupBy(F.col(KIND), *keys).agg(
        *summed_measures(),
        F.max("max_hr").alias("max_hr"),
        F.avg("max_hr").alias("mean_peak_hr"),
        F.avg("mean_hr").alias("mean_hr"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        F.max("exclude_flag").alias("position_error"),
        F.max("exclude_hr").alias("hr_error"),
    )
    joined = join_dimensions(grouped, dims)
    personal_max = F.col("personal_max_hr")
    schema = T.StructType([*REPORT.fields, T.StructField(KIND, T.StringType())]) if with_kind else REPORT
    return conform(joined, schema, constants={
        "exercise_name": _per_kind(kinds, lambda k: _label(k.exercise_name)),
        "exercise_part": _per_kind(kinds, lambda k: _label(k.exercise_part)),
        "system": F.lit("CAT"),
        "relative_max_hr": relative_hr(F.col("max_hr"), personal_max),
        "relative_mean_hr": relative_hr(F.col("mean_peak_hr"), personal_max),
    })
