WITH w AS ({{wearable_measures}}),
g AS (
  SELECT session_date, day_part, player_id, team_id, activity, period_name, exercise_qualifier, pitch_size,
         {{total_measures}}
  FROM w
  WHERE (exclude_flag IS NULL OR exclude_flag = 0) AND activity = 'TR'
    AND remark IS NOT NULL AND remark <> 'Whole exercise'
  GROUP BY session_date, day_part, player_id, team_id, activity, period_name, exercise_qualifier, pitch_size
)
SELECT g.session_date, CAST(NULL AS VARCHAR) AS start_time, g.team_id, t.team_name, g.player_id,
       g.period_name AS exercise_name, CAST(NULL AS VARCHAR) AS exercise_number,
       g.exercise_qualifier, CAST(NULL AS VARCHAR) AS comment,
       'Whole exercise' AS exercise_part, g.pitch_size,
       {{totals_output}}
