SELECT table_row_skey, session_date, player_id, total_distance,
       speed_band_1 AS distance_zone_1, speed_band_2 AS distance_zone_2, speed_band_3 AS distance_zone_3,
       speed_band_4 AS distance_zone_4, speed_band_5 AS distance_zone_5, speed_band_6 AS distance_zone_6,
       dive_left_1 AS dive_left_low, dive_left_2 AS dive_left_medium, dive_left_3 AS dive_left_high,
       dive_right_1 AS dive_right_low, dive_right_2 AS dive_right_medium, dive_right_3 AS dive_right_high,
       jump_low, jump_medium, jump_high
FROM wearable_periods
