SELECT w.table_row_skey, w.player_id, w.session_date, w.max_hr, d.day_max_hr
FROM wearable_periods w
LEFT JOIN (SELECT player_id, session_date, max(max_hr) AS day_max_hr FROM wearable_periods GROUP BY ALL) d
  ON d.player_id = w.player_id AND d.session_date = w.session_date
