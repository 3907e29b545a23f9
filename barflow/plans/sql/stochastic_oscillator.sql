WITH placed AS (
    SELECT symbol, trade_date,
           CASE WHEN count(low) OVER w = 14 AND count(high) OVER w = 14
                THEN 100 * (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0)
           END AS k_line
    FROM {daily_series}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
)
SELECT *, CASE WHEN count(k_line) OVER w3 = 3 THEN avg(k_line) OVER w3 END AS d_line
FROM placed
WINDOW w3 AS (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING)
