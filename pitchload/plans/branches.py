"""Detail branches of the load report: one report row per feed row.

The two activity feeds are first turned into *detail rows* (report columns plus the
player's personal maximum heart rate), then both get the same questionnaire and
day-level context in :func:`attach_context`. Building the context join once lets the
full report join the union of both feeds in one pass instead of one pass per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchload.functions.labels import (
    classify_activity,
    exercise_number,
    exercise_part,
    positioning_exercise_name,
    split_remark,
    wearable_exercise_name,
)
from pitchload.functions.metrics import (
    acceleration_counts,
    hr_error_flag,
    hr_zones_from_seconds,
    relative_hr,
    speed_kmh,
    speed_zones,
)
from pitchload.operators.columns import conform
from pitchload.operators.enrich import Dimensions, join_dimensions, match_day_offsets, readiness_by_day, rpe_by_slot
from pitchload.operators.filters import STRICT_ALLOWED, WEARABLE_ALLOWED, filter_valid
from pitchload.operators.measures import DIVE_BANDS, minutes_from_seconds, with_wearable_measures
from pitchload.operators.windows import DAY_KEYS, day_heart_rate
from pitchload.schemas import JUMPS, REPORT, REPORT_COLUMNS
from pitchload.settings import ReportSettings
from pitchload.sources.tables import FeedTables

# System tags of the two activity feeds.
POSITIONING_SYSTEM = "LPM"
WEARABLE_SYSTEM = "CAT"

# Columns filled only after the context join.
CONTEXT_COLUMNS = ("relative_max_hr", "relative_mean_hr", "rpe", "readiness_score")
# Detail rows: report columns except the context ones, plus what the context step needs.
DETAIL_COLUMNS = tuple(c for c in REPORT_COLUMNS if c not in CONTEXT_COLUMNS) + ("personal_max_hr", "hr_from_day")


def _detail(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Project onto DETAIL_COLUMNS; absent report columns become typed NULLs."""
    types = {f.name: f.dataType.simpleString() for f in REPORT.fields}
    present = dict(df.dtypes)
    out = []
    for name in DETAIL_COLUMNS:
        if name in columns:
            value = columns[name].cast(types[name]) if name in types else columns[name]
        elif name in present:
            value = F.col(name) if present[name] == types.get(name, present[name]) else F.col(name).cast(types[name])
        else:
            value = F.lit(None).cast(types[name])
        out.append(value.alias(name))
    return df.select(*out)


def positioning_detail(tables: FeedTables, dims: Dimensions, settings: ReportSettings) -> DataFrame:
    """Valid tracking rows (flag NULL or 0) of known players, teams and dates as detail rows."""
    rows = join_dimensions(filter_valid(tables.positioning, STRICT_ALLOWED), dims)
    name, part, remark = F.col("exercise_name"), F.col("exercise_part"), F.col("remark")
    columns: dict[str, Column] = {
        "exercise_name": positioning_exercise_name(name, part, settings.marker),
        "exercise_number": exercise_number(name),
        **split_remark(remark),
        "exercise_part": exercise_part(name, part, settings.marker),
        "system": F.lit(POSITIONING_SYSTEM),
        "activity": classify_activity(F.col("session_kind"), name, remark),
        **speed_zones([F.col(f"speed_band_{k}") for k in range(6)]),
        **acceleration_counts([F.col(f"accel_{k}") for k in (1, 2, 3)], [F.col(f"decel_{k}") for k in (1, 2, 3)]),
        **hr_zones_from_seconds([F.col(f"hr_seconds_{k}") for k in range(6)]),
        "max_speed_kmh": speed_kmh(F.col("max_speed_ms")),
        "position_error": F.col("exclude_flag"),
        "hr_error": hr_error_flag(F.col("hr_fault"), F.col("exclude_hr")),
        "hr_from_day": F.lit(False),
    }
    return _detail(rows, columns)


def wearable_detail(tables: FeedTables, dims: Dimensions, settings: ReportSettings) -> DataFrame:
    """Valid wearable rows (flag NULL, 0 or 2) of known players, teams and dates as detail rows."""
    valid = filter_valid(tables.wearable_periods, WEARABLE_ALLOWED)
    rows = with_wearable_measures(join_dimensions(valid, dims))
    period, remark = F.col("period_name"), F.col("remark")
    columns: dict[str, Column] = {
        "exercise_name": wearable_exercise_name(period, remark, F.col("activity"), settings.marker),
        "exercise_part": exercise_part(period, remark, settings.marker),
        **minutes_from_seconds(),
        "system": F.lit(WEARABLE_SYSTEM),
        **{name: F.col(name) for name in DIVE_BANDS},
        **{name: F.col(name) for name in JUMPS},
        "position_error": F.col("exclude_flag"),
        "hr_error": F.col("exclude_hr"),
        "hr_from_day": F.lit(True),
    }
    return _detail(rows, columns)


def rpe_by_day(rpe: DataFrame) -> DataFrame:
    """Per player and day, a map from half-day label to the mean RPE of that half-day.

    Answers are first averaged per player, day and half-day (partial aggregation on the
    map side), so each map holds one entry per distinct half-day label of the day, not
    one per answer. NULL half-days are left out: they never match a feed row.
    """
    slots = rpe_by_slot(rpe).filter(F.col("day_part").isNotNull())
    return slots.groupBy(*DAY_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("day_part", "rpe"))).alias("rpe_by_day_part"))


def day_context(readiness: DataFrame, rpe: DataFrame, wearable: DataFrame | None = None) -> DataFrame:
    """Everything a detail row looks up, keyed by player and day: mean readiness, mean
    RPE per half-day and, when ``wearable`` is given, the day's highest heart rate and
    mean of period means over every stored wearable row.

    All parts are aggregated on the same keys, so they combine without shuffling the
    feeds again, and the detail rows need a single join for all their context.
    """
    context = readiness_by_day(readiness).join(rpe_by_day(rpe), on=DAY_KEYS, how="full")
    if wearable is None:
        return context.select("*", F.lit(None).cast("double").alias("day_max_hr"),
                              F.lit(None).cast("double").alias("day_mean_hr"))
    return day_heart_rate(wearable).join(context, on=DAY_KEYS, how="full")


def attach_context(detail: DataFrame, context: DataFrame, finished: DataFrame | None = None) -> DataFrame:
    """Add day context and mean RPE to detail rows and cast them into the report schema.

    One left join on (player, day): Spark broadcasts the context while it is small and
    otherwise shuffles the wide detail rows once, on keys adaptive execution can split
    when skewed. The half-day's RPE is then looked up in the day's map.

    Relative heart rates: wearable rows use the day's peak and mean heart rate,
    tracking rows their own mean heart rate (and no relative maximum).

    ``finished`` rows of the report, which have no answers, pass through the join unchanged,
    with any further columns of theirs. They must lie by player and day; detail rows are dealt
    out likewise, so neither the join nor a ``distinct`` over the result shuffles them again.
    """
    from_day, personal_max = F.col("hr_from_day"), F.col("personal_max_hr")
    rows = detail.withColumns({name: F.lit(None).cast("double") for name in ("given_max_hr", "given_mean_hr")})
    more = []
    if finished is not None:
        rows = rows.repartition(*DAY_KEYS)
        more = [field for field in finished.schema if field.name not in REPORT_COLUMNS]
        through = finished.drop("rpe", "readiness_score").withColumnsRenamed({"relative_max_hr": "given_max_hr", "relative_mean_hr": "given_mean_hr"})
        rows = rows.unionByName(through, allowMissingColumns=True)
    looked_up = context.withColumnsRenamed({key: f"context_{key}" for key in DAY_KEYS})
    same_day = [F.col(key) == F.col(f"context_{key}") for key in DAY_KEYS]
    joined = rows.join(looked_up, [*same_day, from_day.isNotNull()], "left")  # finished rows find no context
    return conform(joined, T.StructType([*REPORT.fields, *more]), constants={
        "rpe": F.try_element_at(F.col("rpe_by_day_part"), F.col("day_part")),
        "relative_max_hr": F.coalesce("given_max_hr", relative_hr(F.when(from_day, F.col("day_max_hr")), personal_max)),
        "relative_mean_hr": F.coalesce("given_mean_hr", relative_hr(F.when(from_day, F.col("day_mean_hr")).otherwise(F.col("mean_hr")), personal_max)),
    })


def positioning_load(tables: FeedTables, dims: Dimensions, settings: ReportSettings) -> DataFrame:
    """One report row per valid tracking row, with questionnaire scores."""
    return attach_context(positioning_detail(tables, dims, settings),
                          day_context(tables.readiness_answers, tables.rpe_answers))


def wearable_load(tables: FeedTables, dims: Dimensions, settings: ReportSettings) -> DataFrame:
    """One report row per valid wearable row, with day-level relative heart rate and
    questionnaire scores."""
    return attach_context(wearable_detail(tables, dims, settings),
                          day_context(tables.readiness_answers, tables.rpe_answers, tables.wearable_periods))


def detail_load(tables: FeedTables, dims: Dimensions, settings: ReportSettings, finished: DataFrame | None = None,
                once: bool = False) -> DataFrame:
    """Both detail branches through one shared context join (bag union, repeats kept), with
    the ``finished`` report rows, if any. ``once`` drops repeated detail rows before the join."""
    detail = positioning_detail(tables, dims, settings).unionByName(wearable_detail(tables, dims, settings))
    return attach_context(detail.distinct() if once else detail,
                          day_context(tables.readiness_answers, tables.rpe_answers, tables.wearable_periods), finished)


# External columns -> report columns where the names differ.
EXTERNAL_RENAMES: dict[str, str] = {
    "distance_0_7_kmh": "distance_zone_1",
    "distance_7_12_kmh": "distance_zone_2",
    "distance_12_15_kmh": "distance_zone_3",
    "distance_15_17_5_kmh": "distance_zone_4",
    "hi_distance_17_5_22_5_kmh": "distance_zone_5",
    "sprint_distance_over_22_5_kmh": "distance_zone_6",
    "hi_distance_over_17_5_kmh": "high_intensity_distance",
    "accelerations_low": "accel_low",
    "accelerations_medium": "accel_medium",
    "accelerations_high": "accel_high",
    "hr_over_86_pct_min": "hr_over_86_min",
    "hr_86_93_pct_min": "hr_86_93_min",
    "hr_over_93_pct_min": "hr_over_93_min",
    "max_velocity": "max_speed_kmh",
    "error_xy": "position_error",
    "error_hr": "hr_error",
}


def external_load_report(tables: FeedTables, dims: Dimensions) -> DataFrame:
    """External load records in report form. No quality filter and no player or team
    check; only an unknown date drops a row. Stored match offsets are replaced by the
    calendar's."""
    renamed = tables.external_load.drop("days_before_match", "days_after_match").withColumnsRenamed(EXTERNAL_RENAMES)
    return conform(match_day_offsets(renamed, dims), REPORT)
