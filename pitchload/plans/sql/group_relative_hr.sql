SELECT w.player_id, w.session_date,
       max(w.max_hr) / NULLIF(any_value(p.personal_max_hr), 0) * 100 AS relative_max_hr,
       avg(w.max_hr) / NULLIF(any_value(p.personal_max_hr), 0) * 100 AS relative_mean_hr
FROM wearable_periods w
JOIN players p ON w.player_id = p.player_id
GROUP BY w.player_id, w.session_date
