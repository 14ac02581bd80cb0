g.duration_min, 'CAT' AS system, g.activity, CAST(NULL AS VARCHAR) AS match_position,
       g.total_distance, g.distance_zone_1, g.distance_zone_2, g.distance_zone_3, g.distance_zone_4, g.distance_zone_5,
       g.distance_zone_6, g.high_intensity_distance,
       CAST(NULL AS BIGINT) AS accel_low, CAST(NULL AS BIGINT) AS accel_medium, CAST(NULL AS BIGINT) AS accel_high,
       g.hr_low_min, g.hr_medium_min, g.hr_high_min, g.hr_over_86_min, g.hr_86_93_min, g.hr_over_93_min,
       g.max_hr, g.max_hr / NULLIF(p.personal_max_hr, 0) * 100 AS relative_max_hr,
       g.mean_hr, g.mean_peak_hr / NULLIF(p.personal_max_hr, 0) * 100 AS relative_mean_hr,
       CAST(NULL AS DOUBLE) AS hr_index, g.max_speed_kmh,
       g.dive_left_low, g.dive_left_medium, g.dive_left_high, g.dive_right_low, g.dive_right_medium, g.dive_right_high,
       g.jump_low, g.jump_medium, g.jump_high,
       g.position_error, g.hr_error, g.day_part,
       {{offsets:g}},
       CAST(NULL AS DOUBLE) AS rpe, CAST(NULL AS DOUBLE) AS readiness_score
FROM g
JOIN players p ON g.player_id = p.player_id
JOIN teams t ON g.team_id = t.team_id
JOIN match_calendar c ON g.session_date = c.session_date
