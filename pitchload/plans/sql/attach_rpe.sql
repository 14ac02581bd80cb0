SELECT w.table_row_skey, w.player_id, w.session_date, w.day_part, r.rpe
FROM wearable_periods w
LEFT JOIN (SELECT player_id, session_date, day_part, avg(rpe) AS rpe FROM rpe_answers GROUP BY ALL) r
  ON r.player_id = w.player_id AND r.session_date = w.session_date AND r.day_part = w.day_part
