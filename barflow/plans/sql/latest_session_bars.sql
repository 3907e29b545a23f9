SELECT symbol, session_date, bar_time,
       row_number() OVER (PARTITION BY symbol, session_date ORDER BY bar_time)::INTEGER AS bar_no,
       open, high, low, close, volume
FROM {sessions}
QUALIFY session_date = max(session_date) OVER (PARTITION BY symbol)
