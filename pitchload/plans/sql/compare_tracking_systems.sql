WITH w AS (SELECT *, {{clock:start_time}} AS s, {{clock:end_time}} AS e FROM ({{kept_wearable}})),
sessions AS (
  SELECT player_id, session_date, s, CASE WHEN e > s THEN e ELSE e + INTERVAL 1 DAY END AS e,
         sum(duration_sec) / 60 AS duration_min, sum(total_distance) AS total_distance, sum(high_intensity_distance) AS high_intensity_distance,
         max(max_speed_kmh) AS max_speed_kmh, max(max_hr) AS max_hr
  FROM w WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (SELECT *, recorded_at + to_microseconds(CAST(round(duration_min * 60000000) AS BIGINT)) AS until FROM ({{kept_positioning}}) WHERE duration_min > 0)
SELECT x.player_id, x.session_date, x.s AS session_start, x.e AS session_end,
       sum(p.duration_min) AS positioning_duration_min, sum(p.total_distance) AS positioning_total_distance,
       sum(p.speed_band_4 + p.speed_band_5) AS positioning_high_intensity_distance,
       max(p.max_speed_ms) * CAST(3.6 AS DOUBLE) AS positioning_max_speed_kmh, max(p.max_hr) AS positioning_max_hr,
       any_value(x.duration_min) AS wearable_duration_min, any_value(x.total_distance) AS wearable_total_distance,
       any_value(x.high_intensity_distance) AS wearable_high_intensity_distance, any_value(x.max_speed_kmh) AS wearable_max_speed_kmh,
       any_value(x.max_hr) AS wearable_max_hr, sum(p.total_distance) / NULLIF(any_value(x.total_distance), 0) AS distance_ratio
FROM sessions x JOIN p ON p.player_id = x.player_id AND p.recorded_at < x.e AND x.s < p.until
GROUP BY x.player_id, x.session_date, x.s, x.e
