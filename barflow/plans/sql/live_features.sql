SELECT * FROM {live_set}
