SELECT * FROM wearable_periods WHERE activity = 'TR' AND remark IS NOT NULL AND remark <> 'Whole exercise'
