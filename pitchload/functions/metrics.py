"""Numeric rules of the report: durations, speed zones, heart-rate zones and ratios.

Heart-rate zones are kept as whole seconds until the very end: summing whole
seconds is exact in floating point, so totals do not depend on the order in which
partitions are combined, and dividing once by 60 gives the closest minute value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'H:mm:ss' with any number of hour digits and optional ignored fractional seconds.
CLOCK_PATTERN = r"^[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Zone name -> indexes (0-5) of the heart-rate bins it adds up.
HR_ZONE_BINS: dict[str, tuple[int, ...]] = {
    "hr_low_min": (0, 1, 2),
    "hr_medium_min": (3,),
    "hr_high_min": (4, 5),
    "hr_over_86_min": (4, 5),
    "hr_86_93_min": (4,),
    "hr_over_93_min": (5,),
}

# Metres per second -> kilometres per hour.
KMH_PER_MS = 3.6


def clock_seconds(clock: Column | str) -> Column:
    """Whole seconds of an elapsed-time text 'H:mm:ss[.fff]'; NULL if malformed.

    Hours may pass 23; the fraction of a second is ignored. One anchored regular
    expression validates the text and plain substring functions cut out the parts,
    which is about half the cost of extracting each part with its own expression.
    Given a column name, the expression is built as one SQL expression, which is
    much cheaper to construct than a tree of function calls.
    """
    if isinstance(clock, str):
        c = f"`{clock}`"
        pattern = CLOCK_PATTERN.replace("\\", "\\\\")
        return F.expr(
            f"CASE WHEN {c} RLIKE '{pattern}' THEN try_add(try_multiply(try_cast(substring_index({c}, ':', 1) AS BIGINT), 3600), "
            f"try_cast(substring_index(substring_index({c}, ':', 2), ':', -1) AS BIGINT) * 60 "
            f"+ try_cast(substr(substring_index({c}, ':', -1), 1, 2) AS BIGINT)) END"
        )
    hours = F.substring_index(clock, ":", 1).try_cast("long")
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("long")
    seconds = F.substr(F.substring_index(clock, ":", -1), F.lit(1), F.lit(2)).try_cast("long")
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)
    return F.when(clock.rlike(CLOCK_PATTERN), total)


def duration_minutes(clock: Column) -> Column:
    """Elapsed-time text to fractional minutes: '01:30:30' -> 90.5; NULL if malformed."""
    return clock_seconds(clock) / F.lit(60.0)


def speed_zones(bands: Sequence[Column]) -> dict[str, Column]:
    """Six speed-zone distances (0-7, 7-12, 12-15, 15-17.5, 17.5-22.5, >22.5 km/h)
    plus high-intensity distance, the top two zones added (NULL if either is NULL)."""
    if len(bands) != 6:
        raise ValueError("speed_zones needs exactly six bands")
    zones = {f"distance_zone_{k + 1}": band for k, band in enumerate(bands)}
    zones["high_intensity_distance"] = bands[4] + bands[5]
    return zones


def acceleration_counts(accelerations: Sequence[Column], decelerations: Sequence[Column]) -> dict[str, Column]:
    """Accelerations plus decelerations in each of the three intensity categories."""
    names = ("accel_low", "accel_medium", "accel_high")
    return {name: a + d for name, a, d in zip(names, accelerations, decelerations, strict=True)}


def hr_zone_seconds(bins: Sequence[Column]) -> dict[str, Column]:
    """Seconds in each of the six report heart-rate zones from six bins, NULL when any
    bin a zone uses is NULL."""
    if len(bins) != 6:
        raise ValueError("heart-rate zones need exactly six bins")
    zones = {}
    for name, idx in HR_ZONE_BINS.items():
        total = bins[idx[0]]
        for i in idx[1:]:
            total = total + bins[i]
        zones[name] = total
    return zones


def hr_zones_from_seconds(bins: Sequence[Column]) -> dict[str, Column]:
    """Zone minutes from six per-bin second counts (tracking feed)."""
    return {name: secs / F.lit(60.0) for name, secs in hr_zone_seconds(bins).items()}


def hr_zones_from_durations(durations: Sequence[Column]) -> dict[str, Column]:
    """Zone minutes from six band durations held as clock text (wearable feed)."""
    return hr_zones_from_seconds([clock_seconds(d) for d in durations])


def relative_hr(hr: Column, personal_max: Column) -> Column:
    """Heart rate as a percentage of the personal maximum; NULL for a 0 or NULL maximum."""
    return F.try_divide(hr, F.nullif(personal_max, F.lit(0.0))) * F.lit(100.0)


def speed_kmh(speed_ms: Column) -> Column:
    """Metres per second to kilometres per hour."""
    return speed_ms * F.lit(KMH_PER_MS)


def hr_error_flag(fault: Column, exclude_hr: Column) -> Column:
    """1 when the heart-rate sensor reported a fault, else the heart-rate exclusion flag."""
    return F.when(fault == F.lit(1), F.lit(1).cast("long")).otherwise(exclude_hr)
