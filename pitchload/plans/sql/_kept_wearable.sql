SELECT DISTINCT ON (table_row_skey) w.* FROM ({{wearable_measures}}) w
WHERE (exclude_flag IS NULL OR exclude_flag IN (0, 2)) AND player_id IN (SELECT player_id FROM players)
  AND team_id IN (SELECT team_id FROM teams) AND session_date IN (SELECT session_date FROM match_calendar)
