SELECT w.table_row_skey, w.session_date, w.team_id,
       {{offsets:w}}
FROM wearable_periods w
JOIN match_calendar c ON w.session_date = c.session_date
