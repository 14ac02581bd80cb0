-- Wearable rows with per-row measures: clock texts as whole seconds, heart-rate
-- zones in seconds, high-intensity distance as the top two bands added.
SELECT m.*,
       b1 + b2 + b3 AS hr_low_sec,
       b4 AS hr_medium_sec,
       b5 + b6 AS hr_high_sec,
       b5 + b6 AS hr_over_86_sec,
       b5 AS hr_86_93_sec,
       b6 AS hr_over_93_sec,
       speed_band_5 + speed_band_6 AS high_intensity_distance
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(duration, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(duration, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(duration, ':', 3), 1, 2) AS BIGINT) END AS duration_sec,
        CASE WHEN regexp_full_match(hr_duration_1, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_1, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_1, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_1, ':', 3), 1, 2) AS BIGINT) END AS b1,
        CASE WHEN regexp_full_match(hr_duration_2, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_2, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_2, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_2, ':', 3), 1, 2) AS BIGINT) END AS b2,
        CASE WHEN regexp_full_match(hr_duration_3, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_3, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_3, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_3, ':', 3), 1, 2) AS BIGINT) END AS b3,
        CASE WHEN regexp_full_match(hr_duration_4, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_4, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_4, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_4, ':', 3), 1, 2) AS BIGINT) END AS b4,
        CASE WHEN regexp_full_match(hr_duration_5, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_5, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_5, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_5, ':', 3), 1, 2) AS BIGINT) END AS b5,
        CASE WHEN regexp_full_match(hr_duration_6, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(split_part(hr_duration_6, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(hr_duration_6, ':', 2) AS BIGINT) * 60 + TRY_CAST(substr(split_part(hr_duration_6, ':', 3), 1, 2) AS BIGINT) END AS b6
    FROM wearable_periods
) m
