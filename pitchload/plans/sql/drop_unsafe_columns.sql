SELECT table_name, column_name
FROM information_schema.columns
WHERE table_name IN ('positioning', 'wearable_periods', 'external_load', 'rpe_answers', 'readiness_answers',
                     'players', 'teams', 'match_calendar')
  AND (contains(column_name, '(') OR contains(column_name, ')'))
