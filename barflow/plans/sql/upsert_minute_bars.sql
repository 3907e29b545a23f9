SELECT * FROM {sessions}
