SELECT symbol, bar_time, poll_id, open, high, low, close, volume
FROM {polled_bars}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY poll_id DESC, line_no DESC) = 1
