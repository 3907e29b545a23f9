SELECT * FROM {polled_bars}
