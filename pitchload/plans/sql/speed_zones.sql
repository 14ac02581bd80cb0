SELECT table_row_skey,
       speed_band_1 AS distance_zone_1, speed_band_2 AS distance_zone_2, speed_band_3 AS distance_zone_3,
       speed_band_4 AS distance_zone_4, speed_band_5 AS distance_zone_5, speed_band_6 AS distance_zone_6,
       speed_band_5 + speed_band_6 AS high_intensity_distance
FROM wearable_periods
