WITH w AS ({{wearable_measures}})
SELECT table_row_skey,
       hr_low_sec / 60 AS hr_low_min, hr_medium_sec / 60 AS hr_medium_min, hr_high_sec / 60 AS hr_high_min,
       hr_over_86_sec / 60 AS hr_over_86_min, hr_86_93_sec / 60 AS hr_86_93_min, hr_over_93_sec / 60 AS hr_over_93_min
FROM w
