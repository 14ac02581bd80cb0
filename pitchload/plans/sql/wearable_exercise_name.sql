SELECT period_name, remark, activity,
       CASE WHEN contains(period_name, 'Club') THEN remark
            WHEN contains(period_name, 'Individueel') THEN 'Individueel'
            WHEN activity IN ('RH', 'IT') AND period_name <> 'Extra' THEN 'Individueel'
            ELSE period_name END AS exercise_name
FROM (SELECT DISTINCT period_name, remark, activity FROM wearable_periods)
