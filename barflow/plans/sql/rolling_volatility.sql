SELECT symbol, trade_date,
       CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS daily_volatility
FROM (SELECT *, close / nullif(p, 0) - 1 AS r FROM {daily_moves})
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
