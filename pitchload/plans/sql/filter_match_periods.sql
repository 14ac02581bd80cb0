SELECT * FROM wearable_periods WHERE contains(period_name, 'Club') AND activity = 'WD'
