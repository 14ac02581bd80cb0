WITH a AS (
  SELECT player_id, session_date, match_position, sum(duration_min) AS m, sum(total_distance) AS t, sum(speed_band_0) AS z1, sum(speed_band_1) AS z2,
         sum(speed_band_2) AS z3, sum(speed_band_3) AS z4, sum(speed_band_4) AS z5, sum(speed_band_5) AS z6
  FROM ({{kept_positioning}})
  WHERE {{tracking_activity}} = 'WD' AND contains(exercise_name, 'Club') AND match_position IS NOT NULL GROUP BY 1, 2, 3)
SELECT match_position, season, count(DISTINCT player_id) AS players, count(*) AS appearances, avg(m) AS mean_duration_min, avg(t) AS mean_total_distance,
       avg(z1) AS mean_distance_zone_1, avg(z2) AS mean_distance_zone_2, avg(z3) AS mean_distance_zone_3, avg(z4) AS mean_distance_zone_4,
       avg(z5) AS mean_distance_zone_5, avg(z6) AS mean_distance_zone_6
FROM a JOIN match_calendar USING (session_date) GROUP BY match_position, season
