SELECT * FROM {windowed_set}
