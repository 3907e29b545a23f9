SELECT symbol, trade_date, CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS bb_middle,
       bb_middle + 2 * stddev_samp(close) OVER w AS bb_upper,
       bb_middle - 2 * stddev_samp(close) OVER w AS bb_lower
FROM {daily_series}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
