SELECT * EXCLUDE (heart_rate_load_average) FROM wearable_periods
