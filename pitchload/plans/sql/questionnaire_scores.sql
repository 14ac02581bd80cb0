WITH r AS (
  SELECT player_id, session_date,
         avg(CASE WHEN day_part = 'AM' THEN rpe END) AS rpe_am,
         avg(CASE WHEN day_part = 'PM' THEN rpe END) AS rpe_pm,
         count(*) AS rpe_answer_count
  FROM rpe_answers GROUP BY ALL),
q AS (
  SELECT player_id, session_date, avg(readiness_score) AS readiness_score, count(*) AS readiness_answer_count
  FROM readiness_answers GROUP BY ALL)
SELECT coalesce(r.player_id, q.player_id) AS player_id, coalesce(r.session_date, q.session_date) AS session_date,
       r.rpe_am, r.rpe_pm, q.readiness_score,
       CAST(coalesce(r.rpe_answer_count, 0) AS BIGINT) AS rpe_answer_count,
       CAST(coalesce(q.readiness_answer_count, 0) AS BIGINT) AS readiness_answer_count
FROM r FULL OUTER JOIN q ON r.player_id = q.player_id AND r.session_date = q.session_date
