SELECT * FROM wearable_periods WHERE exclude_flag IS NULL OR exclude_flag IN (0, 2)
