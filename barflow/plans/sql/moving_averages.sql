SELECT symbol, trade_date,
       CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       avg(close) OVER w5 AS partial_5, avg(close) OVER w20 AS partial_20
FROM {daily_series}
WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
       w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
