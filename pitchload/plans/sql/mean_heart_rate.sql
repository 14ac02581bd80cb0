SELECT player_id, session_date, avg(mean_hr) AS mean_hr
FROM wearable_periods
GROUP BY player_id, session_date
