SELECT w.table_row_skey, w.player_id, w.session_date, r.readiness_score
FROM wearable_periods w
LEFT JOIN (SELECT player_id, session_date, avg(readiness_score) AS readiness_score FROM readiness_answers GROUP BY ALL) r
  ON r.player_id = w.player_id AND r.session_date = w.session_date
