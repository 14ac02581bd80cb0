SELECT 'positioning' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM positioning
UNION ALL SELECT 'wearable_periods', count(*) FROM wearable_periods
UNION ALL SELECT 'external_load', count(*) FROM external_load
UNION ALL SELECT 'rpe_answers', count(*) FROM rpe_answers
UNION ALL SELECT 'readiness_answers', count(*) FROM readiness_answers
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'match_calendar', count(*) FROM match_calendar
