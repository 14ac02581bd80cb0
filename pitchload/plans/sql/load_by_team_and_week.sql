WITH days AS (
  SELECT player_id, session_date, team_id, activity, isoyear(session_date) AS iso_year, week(session_date) AS iso_week,
         sum(duration_sec) AS duration_sec, sum(total_distance) AS total_distance, sum(high_intensity_distance) AS high_intensity_distance
  FROM ({{kept_wearable}}) GROUP BY ALL)
SELECT team_id, iso_year, iso_week, activity,
       GROUPING(team_id) = 1 AS all_teams, GROUPING(iso_week) = 1 AS all_weeks, GROUPING(activity) = 1 AS all_activities,
       count(DISTINCT player_id) AS players, count(DISTINCT (player_id, session_date)) AS player_days,
       sum(duration_sec) / 60 AS duration_min, sum(total_distance) AS total_distance, sum(high_intensity_distance) AS high_intensity_distance
FROM days GROUP BY CUBE (team_id, (iso_year, iso_week), activity)
