WITH cells AS (
    UNPIVOT (SELECT * FROM {daily_set})
    ON open, high, low, volume, returns, log_returns, price_range, price_range_pct, sma_5, sma_20,
       ema_5, ema_20, rsi
    INTO NAME feature VALUE v
)
SELECT symbol, feature, CASE WHEN abs(sum(v)) < 1e-9 THEN 0 ELSE sum(v) END AS total, total <> 0 AS is_kept
FROM cells
GROUP BY symbol, feature
