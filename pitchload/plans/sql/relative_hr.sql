SELECT q.session_date, q.recorded_at, q.player_id, q.mean_hr, p.personal_max_hr,
       q.mean_hr / NULLIF(p.personal_max_hr, 0) * 100 AS relative_mean_hr
FROM positioning q
JOIN players p ON q.player_id = p.player_id
