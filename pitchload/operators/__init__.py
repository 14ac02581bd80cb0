"""DataFrame-level steps of the report: filters, joins, aggregates, set operations."""

from pitchload.operators.aggregates import audit_row_counts, group_relative_hr, mean_heart_rate, peak_load, sum_load
from pitchload.operators.columns import conform, drop_unsafe_columns, map_columns, normalize_headers
from pitchload.operators.enrich import (
    DimensionKeyError,
    Dimensions,
    attach_readiness,
    attach_rpe,
    dimension_key_report,
    join_dimensions,
    match_day_offsets,
    prepare_dimensions,
)
from pitchload.operators.filters import (
    filter_exercise_parts,
    filter_match_periods,
    filter_team_training,
    filter_valid,
)
from pitchload.operators.preview import preview_rows
from pitchload.operators.windows import daily_mean_hr, daily_peak_hr, day_heart_rate

__all__ = [
    "DimensionKeyError",
    "Dimensions",
    "attach_readiness",
    "attach_rpe",
    "audit_row_counts",
    "conform",
    "daily_mean_hr",
    "daily_peak_hr",
    "day_heart_rate",
    "dimension_key_report",
    "drop_unsafe_columns",
    "filter_exercise_parts",
    "filter_match_periods",
    "filter_team_training",
    "filter_valid",
    "group_relative_hr",
    "join_dimensions",
    "map_columns",
    "match_day_offsets",
    "mean_heart_rate",
    "normalize_headers",
    "peak_load",
    "prepare_dimensions",
    "preview_rows",
    "sum_load",
]
