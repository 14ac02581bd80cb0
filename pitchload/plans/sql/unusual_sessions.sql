WITH sessions AS (
  SELECT player_id, session_date, day_part, activity, sum(total_distance) AS total_distance
  FROM ({{kept_wearable}}) WHERE activity IS NOT NULL GROUP BY ALL HAVING sum(total_distance) IS NOT NULL),
usual AS (
  SELECT player_id, activity, count(*) AS sessions, quantile_disc(total_distance, 0.5) AS usual_distance
  FROM sessions GROUP BY ALL HAVING count(*) >= 10),
apart AS (SELECT *, total_distance - usual_distance AS difference FROM sessions JOIN usual USING (player_id, activity)),
spreads AS (SELECT player_id, activity, quantile_disc(abs(difference), 0.5) AS spread FROM apart GROUP BY ALL)
SELECT player_id, session_date, day_part, activity, sessions, total_distance, usual_distance, spread, difference / spread AS times_spread
FROM apart JOIN spreads USING (player_id, activity) WHERE spread > 0 AND abs(difference) > 4 * spread
