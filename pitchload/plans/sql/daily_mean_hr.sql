SELECT w.table_row_skey, w.player_id, w.session_date, w.mean_hr, d.day_mean_hr
FROM wearable_periods w
LEFT JOIN (SELECT player_id, session_date, avg(mean_hr) AS day_mean_hr FROM wearable_periods GROUP BY ALL) d
  ON d.player_id = w.player_id AND d.session_date = w.session_date
