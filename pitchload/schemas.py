"""Typed schemas of the eight input tables and of the 54-column load report.

Every input is read with an explicit schema so that a column that drifts in type
fails at the scan instead of silently widening a union further down the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...'."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


TEAMS = _struct(
    "team_id long, team_name string, squad_group string, positioning_team_ref long, "
    "wearable_team_ref string, injury_team_ref long"
)

CALENDAR = _struct(
    "session_date date, team_1_days_before long, team_1_days_after long, "
    "team_2_days_before long, team_2_days_after long, team_3_days_before long, "
    "team_3_days_after long, team_5_days_before long, team_5_days_after long, "
    "iso_week long, season string"
)

PLAYERS = _struct("player_id long, initial string, last_name string, personal_max_hr double")

WEARABLE = _struct(
    "table_row_skey long, session_date date, start_time string, end_time string, "
    "day_part string, team_id long, player_id long, period_number long, period_name string, "
    "activity string, remark string, exercise_qualifier string, comment string, "
    "pitch_size string, duration string, total_distance double, speed_band_1 double, "
    "speed_band_2 double, speed_band_3 double, speed_band_4 double, speed_band_5 double, "
    "speed_band_6 double, hr_duration_1 string, hr_duration_2 string, hr_duration_3 string, "
    "hr_duration_4 string, hr_duration_5 string, hr_duration_6 string, max_hr double, "
    "mean_hr double, max_speed_kmh double, heart_rate_index double, dive_left_1 long, "
    "dive_left_2 long, dive_left_3 long, dive_right_1 long, dive_right_2 long, "
    "dive_right_3 long, jump_low long, jump_medium long, jump_high long, exclude_flag long, "
    "exclude_hr long, heart_rate_load_average double, loaded_at timestamp_ntz, "
    "file_name string, is_processed long"
)

POSITIONING = _struct(
    "session_date date, recorded_at timestamp_ntz, start_time string, day_part string, "
    "team_id long, player_id long, exercise_name string, exercise_part string, remark string, "
    "session_kind string, match_position string, duration_min double, total_distance double, "
    "speed_band_0 double, speed_band_1 double, speed_band_2 double, speed_band_3 double, "
    "speed_band_4 double, speed_band_5 double, accel_1 long, accel_2 long, accel_3 long, "
    "decel_1 long, decel_2 long, decel_3 long, hr_seconds_0 double, hr_seconds_1 double, "
    "hr_seconds_2 double, hr_seconds_3 double, hr_seconds_4 double, hr_seconds_5 double, "
    "max_hr double, mean_hr double, hr_index double, max_speed_ms double, exclude_flag long, "
    "exclude_hr long, hr_fault long"
)

EXTERNAL = _struct(
    "id long, session_date date, start_time string, team_id long, team_name string, "
    "player_id long, exercise_name string, exercise_number string, exercise_qualifier string, "
    "comment string, exercise_part string, pitch_size string, duration_min double, "
    "system string, activity string, match_position string, total_distance double, "
    "distance_0_7_kmh double, distance_7_12_kmh double, distance_12_15_kmh double, "
    "distance_15_17_5_kmh double, hi_distance_17_5_22_5_kmh double, "
    "sprint_distance_over_22_5_kmh double, hi_distance_over_17_5_kmh double, "
    "accelerations_low long, accelerations_medium long, accelerations_high long, "
    "hr_low_min double, hr_medium_min double, hr_high_min double, hr_over_86_pct_min double, "
    "hr_86_93_pct_min double, hr_over_93_pct_min double, max_hr double, "
    "relative_max_hr double, mean_hr double, relative_mean_hr double, hr_index double, "
    "max_velocity double, error_xy long, error_hr long, comments string, day_part string, "
    "days_before_match long, days_after_match long, entered_at timestamp_ntz"
)

RPE = _struct(
    "answer_id long, player_id long, session_date date, day_part string, rpe double, "
    "answered_at timestamp_ntz"
)

READINESS = _struct(
    "answer_id long, player_id long, session_date date, readiness_score double, "
    "answered_at timestamp_ntz"
)

# Table name -> schema, in the order the report lists its sources.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "positioning": POSITIONING,
    "wearable_periods": WEARABLE,
    "external_load": EXTERNAL,
    "rpe_answers": RPE,
    "readiness_answers": READINESS,
    "players": PLAYERS,
    "teams": TEAMS,
    "match_calendar": CALENDAR,
}

FACT_TABLES = ("positioning", "wearable_periods", "rpe_answers", "readiness_answers", "external_load")
DIMENSION_TABLES = ("players", "teams", "match_calendar")

# The 54 report columns in report order.
REPORT = _struct(
    "session_date date, start_time string, team_id long, team_name string, player_id long, "
    "exercise_name string, exercise_number string, exercise_qualifier string, comment string, "
    "exercise_part string, pitch_size string, duration_min double, system string, "
    "activity string, match_position string, total_distance double, distance_zone_1 double, "
    "distance_zone_2 double, distance_zone_3 double, distance_zone_4 double, "
    "distance_zone_5 double, distance_zone_6 double, high_intensity_distance double, "
    "accel_low long, accel_medium long, accel_high long, hr_low_min double, "
    "hr_medium_min double, hr_high_min double, hr_over_86_min double, hr_86_93_min double, "
    "hr_over_93_min double, max_hr double, relative_max_hr double, mean_hr double, "
    "relative_mean_hr double, hr_index double, max_speed_kmh double, dive_left_low long, "
    "dive_left_medium long, dive_left_high long, dive_right_low long, dive_right_medium long, "
    "dive_right_high long, jump_low long, jump_medium long, jump_high long, "
    "position_error long, hr_error long, day_part string, days_before_match long, "
    "days_after_match long, rpe double, readiness_score double"
)

REPORT_COLUMNS: tuple[str, ...] = tuple(f.name for f in REPORT.fields)

DISTANCE_ZONES = tuple(f"distance_zone_{k}" for k in range(1, 7))
HR_ZONES = ("hr_low_min", "hr_medium_min", "hr_high_min", "hr_over_86_min", "hr_86_93_min", "hr_over_93_min")
ACCELERATIONS = ("accel_low", "accel_medium", "accel_high")
DIVES = (
    "dive_left_low", "dive_left_medium", "dive_left_high",
    "dive_right_low", "dive_right_medium", "dive_right_high",
)
JUMPS = ("jump_low", "jump_medium", "jump_high")
