SELECT symbol, trade_date,
       CASE WHEN row_no >= 14 THEN avg(greatest(d, 0)) OVER w END AS avg_gain,
       CASE WHEN row_no >= 14 THEN avg(greatest(-d, 0)) OVER w END AS avg_loss,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM {daily_moves}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
