SELECT duration,
       CASE WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN (TRY_CAST(split_part(duration, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(duration, ':', 2) AS BIGINT) * 60
                  + TRY_CAST(substr(split_part(duration, ':', 3), 1, 2) AS BIGINT)) / 60 END AS minutes
FROM (SELECT DISTINCT duration FROM wearable_periods)
