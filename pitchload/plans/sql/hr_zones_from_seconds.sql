SELECT session_date, recorded_at, player_id,
       (hr_seconds_0 + hr_seconds_1 + hr_seconds_2) / 60 AS hr_low_min,
       hr_seconds_3 / 60 AS hr_medium_min,
       (hr_seconds_4 + hr_seconds_5) / 60 AS hr_high_min,
       (hr_seconds_4 + hr_seconds_5) / 60 AS hr_over_86_min,
       hr_seconds_4 / 60 AS hr_86_93_min,
       hr_seconds_5 / 60 AS hr_over_93_min
FROM positioning
