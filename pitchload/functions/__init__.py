"""Column-level rules of the load report: labels, metrics and header names."""

from pitchload.functions.headers import has_unsafe_characters, plain_name, plain_names
from pitchload.functions.labels import (
    classify_activity,
    exercise_number,
    exercise_part,
    player_display_name,
    positioning_exercise_name,
    split_remark,
    strip_exercise_prefix,
    wearable_exercise_name,
)
from pitchload.functions.metrics import (
    acceleration_counts,
    clock_seconds,
    duration_minutes,
    hr_error_flag,
    hr_zone_seconds,
    hr_zones_from_durations,
    hr_zones_from_seconds,
    relative_hr,
    speed_kmh,
    speed_zones,
)

__all__ = [
    "acceleration_counts",
    "classify_activity",
    "clock_seconds",
    "duration_minutes",
    "exercise_number",
    "exercise_part",
    "has_unsafe_characters",
    "hr_error_flag",
    "hr_zone_seconds",
    "hr_zones_from_durations",
    "hr_zones_from_seconds",
    "plain_name",
    "plain_names",
    "player_display_name",
    "positioning_exercise_name",
    "relative_hr",
    "speed_kmh",
    "speed_zones",
    "split_remark",
    "strip_exercise_prefix",
    "wearable_exercise_name",
]
