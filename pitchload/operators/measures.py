"""Per-row load measures of the wearable feed, shared by detail rows and totals.

Durations stay in whole seconds (``*_sec`` columns) until a value is reported, so a
detail row reports ``seconds / 60`` and a total reports ``sum(seconds) / 60``: the
same number as summing the per-row minutes, without order-dependent rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchload.functions.metrics import clock_seconds, hr_zone_seconds, speed_zones
from pitchload.schemas import DISTANCE_ZONES, DIVES, HR_ZONES, JUMPS

# Report minute column -> per-row seconds column it is derived from.
SECONDS_MEASURES: dict[str, str] = {
    "duration_min": "duration_sec",
    **{zone: zone.replace("_min", "_sec") for zone in HR_ZONES},
}
# Measures summed as they are (metres and counts).
PLAIN_MEASURES: tuple[str, ...] = ("total_distance", *DISTANCE_ZONES, "high_intensity_distance", *DIVES, *JUMPS)
# Report order of the 24 summed measures.
SUMMED_MEASURES: tuple[str, ...] = (
    "duration_min", "total_distance", *DISTANCE_ZONES, "high_intensity_distance", *HR_ZONES, *DIVES, *JUMPS,
)

# Wearable dive bands 1-3 -> report low/medium/high.
DIVE_BANDS: dict[str, str] = {
    "dive_left_low": "dive_left_1", "dive_left_medium": "dive_left_2", "dive_left_high": "dive_left_3",
    "dive_right_low": "dive_right_1", "dive_right_medium": "dive_right_2", "dive_right_high": "dive_right_3",
}


def wearable_measure_columns() -> dict[str, Column]:
    """Per-row measures of a wearable row under report names (durations in seconds)."""
    columns: dict[str, Column] = {"duration_sec": clock_seconds("duration")}
    columns.update(speed_zones([F.col(f"speed_band_{k}") for k in range(1, 7)]))
    band_seconds = hr_zone_seconds([clock_seconds(f"hr_duration_{k}") for k in range(1, 7)])
    columns.update({SECONDS_MEASURES[zone]: secs for zone, secs in band_seconds.items()})
    columns.update({name: F.col(source) for name, source in DIVE_BANDS.items()})
    return columns


def with_wearable_measures(df: DataFrame) -> DataFrame:
    """Add the per-row measures to wearable rows."""
    return df.withColumns(wearable_measure_columns())


def minutes_from_seconds() -> dict[str, Column]:
    """Per-row minute columns from the ``*_sec`` columns."""
    return {name: F.col(sec) / F.lit(60.0) for name, sec in SECONDS_MEASURES.items()}


def summed_measures() -> list[Column]:
    """The 24 sums of a load total, in report order. NULLs are skipped; a sum of
    nothing but NULLs is NULL."""
    sums = []
    for name in SUMMED_MEASURES:
        if name in SECONDS_MEASURES:
            sums.append((F.sum(SECONDS_MEASURES[name]) / F.lit(60.0)).alias(name))
        else:
            sums.append(F.sum(name).alias(name))
    return sums
