SELECT * FROM {poll_statuses}
