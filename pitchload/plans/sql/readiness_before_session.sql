WITH s AS (SELECT DISTINCT player_id, {{clock:start_time}} AS session_start FROM ({{kept_wearable}})),
a AS (SELECT DISTINCT * FROM readiness_answers WHERE readiness_score IS NOT NULL)
SELECT s.player_id, s.session_start,
       arg_max(a.readiness_score, (a.answered_at, a.answer_id)) AS readiness_score, max(a.answered_at) AS answered_at, avg(a.readiness_score) AS usual_score
FROM s LEFT JOIN a ON a.player_id = s.player_id AND a.answered_at < s.session_start
WHERE s.session_start IS NOT NULL GROUP BY s.player_id, s.session_start
