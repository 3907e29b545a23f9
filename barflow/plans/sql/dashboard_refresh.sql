SELECT * FROM {snapshots}
QUALIFY session_date = max(session_date) OVER (PARTITION BY symbol)
