SELECT session_date, recorded_at, player_id, max_speed_ms, max_speed_ms * CAST(3.6 AS DOUBLE) AS max_speed_kmh
FROM positioning
