SELECT player_id, session_date, max(max_hr) AS max_hr, max(max_speed_kmh) AS max_speed_kmh,
       max(exclude_flag) AS position_error, max(exclude_hr) AS hr_error
FROM wearable_periods
GROUP BY player_id, session_date
