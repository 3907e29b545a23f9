SELECT * FROM {timely_bars}
