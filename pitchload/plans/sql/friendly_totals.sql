WITH w AS ({{wearable_measures}}),
g AS (
  SELECT session_date, day_part, player_id, team_id, activity, period_name, exclude_flag,
         {{total_measures}}
  FROM w
  WHERE (exclude_flag IS NULL OR exclude_flag = 0) AND activity = 'OEF' AND contains(period_name, 'Club')
  GROUP BY session_date, day_part, player_id, team_id, activity, period_name, exclude_flag
)
SELECT g.session_date, CAST(NULL AS VARCHAR) AS start_time, g.team_id, t.team_name, g.player_id,
       'Whole Game' AS exercise_name, CAST(NULL AS VARCHAR) AS exercise_number,
       CAST(NULL AS VARCHAR) AS exercise_qualifier, CAST(NULL AS VARCHAR) AS comment,
       g.period_name AS exercise_part, CAST(NULL AS VARCHAR) AS pitch_size,
       {{totals_output}}
