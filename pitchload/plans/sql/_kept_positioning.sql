SELECT DISTINCT * FROM positioning
WHERE (exclude_flag IS NULL OR exclude_flag = 0) AND player_id IN (SELECT player_id FROM players)
  AND team_id IN (SELECT team_id FROM teams) AND session_date IN (SELECT session_date FROM match_calendar)
