SELECT session_date, recorded_at, player_id,
       accel_1 + decel_1 AS accel_low, accel_2 + decel_2 AS accel_medium, accel_3 + decel_3 AS accel_high
FROM positioning
