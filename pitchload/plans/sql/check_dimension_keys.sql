SELECT 'players' AS table_name, 'player_id' AS key_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(player_id) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT player_id FROM players WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM players
UNION ALL
SELECT 'teams', 'team_id', CAST(count(*) AS BIGINT), CAST(count(*) - count(team_id) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT team_id FROM teams WHERE team_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
FROM teams
UNION ALL
SELECT 'match_calendar', 'session_date', CAST(count(*) AS BIGINT), CAST(count(*) - count(session_date) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT session_date FROM match_calendar WHERE session_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
FROM match_calendar
