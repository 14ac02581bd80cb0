SELECT lower(trim(CASE WHEN contains(period_name, ') ') THEN ltrim(substring(period_name, strpos(period_name, ')') + 1), ' ') ELSE period_name END, ' ')) AS exercise,
       lower(trim(pitch_size, ' ')) AS pitch, count(DISTINCT player_id) AS players, count(DISTINCT (player_id, session_date)) AS player_days,
       sum(total_distance) FILTER (duration_sec IS NOT NULL) * 60 / NULLIF(sum(duration_sec) FILTER (total_distance IS NOT NULL), 0) AS distance_per_min,
       sum(high_intensity_distance) FILTER (duration_sec IS NOT NULL) * 60 / NULLIF(sum(duration_sec) FILTER (high_intensity_distance IS NOT NULL), 0) AS high_intensity_per_min,
       sum(hr_high_sec) FILTER (duration_sec IS NOT NULL) / NULLIF(sum(duration_sec) FILTER (hr_high_sec IS NOT NULL), 0) AS high_hr_share
FROM ({{kept_wearable}})
WHERE (exclude_flag IS NULL OR exclude_flag = 0) AND activity = 'TR' AND remark IS NOT NULL AND remark <> 'Whole exercise' AND period_name IS NOT NULL
GROUP BY 1, 2
