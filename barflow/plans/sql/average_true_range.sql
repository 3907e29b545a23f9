SELECT symbol, trade_date, true_range,
       CASE WHEN count(true_range) OVER w = 14 THEN avg(true_range) OVER w END AS atr
FROM (SELECT *, greatest(high - low, abs(high - p), abs(low - p)) AS true_range FROM {daily_moves})
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
