SELECT * FROM {daily_set}
