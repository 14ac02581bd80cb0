sum(duration_sec) / 60 AS duration_min,
         sum(total_distance) AS total_distance,
         sum(speed_band_1) AS distance_zone_1, sum(speed_band_2) AS distance_zone_2, sum(speed_band_3) AS distance_zone_3,
         sum(speed_band_4) AS distance_zone_4, sum(speed_band_5) AS distance_zone_5, sum(speed_band_6) AS distance_zone_6,
         sum(high_intensity_distance) AS high_intensity_distance,
         sum(hr_low_sec) / 60 AS hr_low_min, sum(hr_medium_sec) / 60 AS hr_medium_min, sum(hr_high_sec) / 60 AS hr_high_min,
         sum(hr_over_86_sec) / 60 AS hr_over_86_min, sum(hr_86_93_sec) / 60 AS hr_86_93_min, sum(hr_over_93_sec) / 60 AS hr_over_93_min,
         CAST(sum(dive_left_1) AS BIGINT) AS dive_left_low, CAST(sum(dive_left_2) AS BIGINT) AS dive_left_medium,
         CAST(sum(dive_left_3) AS BIGINT) AS dive_left_high, CAST(sum(dive_right_1) AS BIGINT) AS dive_right_low,
         CAST(sum(dive_right_2) AS BIGINT) AS dive_right_medium, CAST(sum(dive_right_3) AS BIGINT) AS dive_right_high,
         CAST(sum(jump_low) AS BIGINT) AS jump_low, CAST(sum(jump_medium) AS BIGINT) AS jump_medium, CAST(sum(jump_high) AS BIGINT) AS jump_high,
         max(max_hr) AS max_hr, avg(max_hr) AS mean_peak_hr, avg(mean_hr) AS mean_hr, max(max_speed_kmh) AS max_speed_kmh,
         max(exclude_flag) AS position_error, max(exclude_hr) AS hr_error
