SELECT * FROM wearable_periods
