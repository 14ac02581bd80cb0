WITH rows AS (
  SELECT player_id, session_date, {{tracking_activity}} AS activity, exercise_name AS name FROM positioning
  UNION ALL SELECT player_id, session_date, activity, period_name FROM wearable_periods
  UNION ALL SELECT player_id, session_date, activity, exercise_name FROM external_load),
rehab AS (SELECT DISTINCT player_id, session_date AS d FROM rows WHERE activity = 'RH'),
team AS (SELECT DISTINCT player_id, session_date AS d FROM rows
         WHERE activity IN ('WD', 'OEF') OR (activity = 'TR' AND name NOT IN ('Extra', 'individueel', 'herstel'))
         EXCEPT SELECT * FROM rehab),
back AS (SELECT r.player_id, r.d, min(t.d) AS team_return FROM rehab r LEFT JOIN team t ON t.player_id = r.player_id AND t.d > r.d GROUP BY ALL),
spells AS (SELECT player_id, min(d) AS rehab_start, max(d) AS rehab_end, count(*) AS rehab_days, team_return FROM back GROUP BY player_id, team_return)
SELECT s.player_id, s.rehab_start, s.rehab_end, s.rehab_days,
       (SELECT min(r.session_date) FROM rows r WHERE r.player_id = s.player_id AND r.activity = 'IT' AND r.session_date >= s.rehab_start
          AND (s.team_return IS NULL OR r.session_date < s.team_return)) AS individual_start,
       s.team_return,
       (SELECT min(r.session_date) FROM rows r WHERE r.player_id = s.player_id AND r.activity = 'WD' AND r.session_date >= s.team_return
          AND NOT EXISTS (SELECT 1 FROM rehab n WHERE n.player_id = s.player_id AND n.d > s.rehab_end AND n.d <= r.session_date)) AS match_return,
       date_diff('day', s.rehab_start, s.team_return) AS days_out
FROM spells s
