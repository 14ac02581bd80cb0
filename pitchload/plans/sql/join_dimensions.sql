SELECT w.table_row_skey, w.session_date, w.team_id, w.player_id, t.team_name, p.personal_max_hr
FROM wearable_periods w
JOIN players p ON w.player_id = p.player_id
JOIN teams t ON w.team_id = t.team_id
JOIN match_calendar c ON w.session_date = c.session_date
