SELECT * FROM wearable_periods
WHERE activity = 'TR' AND period_name IS NOT NULL AND period_name NOT IN ('Extra', 'individueel', 'herstel')
