SELECT symbol, trade_date,
       CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_sma_5,
       CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_sma_20,
       volume / nullif(volume_sma_5, 0) AS volume_ratio
FROM {daily_series}
WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
       w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
