WITH w AS ({{wearable_measures}}),
g AS (
  SELECT session_date, start_time, day_part, player_id, team_id, activity, exclude_flag,
         {{total_measures}}
  FROM w
  WHERE (exclude_flag IS NULL OR exclude_flag = 0) AND activity = 'TR'
    AND period_name IS NOT NULL AND period_name NOT IN ('Extra', 'individueel', 'herstel')
  GROUP BY session_date, start_time, day_part, player_id, team_id, activity, exclude_flag
)
SELECT g.session_date, g.start_time, g.team_id, t.team_name, g.player_id,
       'Whole Dataset' AS exercise_name, CAST(NULL AS VARCHAR) AS exercise_number,
       CAST(NULL AS VARCHAR) AS exercise_qualifier, CAST(NULL AS VARCHAR) AS comment,
       'Whole exercise' AS exercise_part, CAST(NULL AS VARCHAR) AS pitch_size,
       {{totals_output}}
