-- One row per day and scaled column, with the symbol's mean and scale and the value's z-score.
WITH cells AS (
    UNPIVOT (
        SELECT symbol, trade_date, close, returns, log_returns, price_range_pct, sma_5, sma_20, ema_5,
               ema_20, rsi, bb_upper, bb_lower, k_line, d_line, volume_sma_5, volume_ratio, macd,
               macd_signal, daily_volatility, atr
        FROM {daily_set}
    ) ON COLUMNS(* EXCLUDE (symbol, trade_date)) INTO NAME column_name VALUE v
)
SELECT *, count(*) OVER w AS n, avg(v) OVER w AS mean_value,
       CASE WHEN stddev_pop(v) OVER w < 1e-9 THEN 1 ELSE stddev_pop(v) OVER w END AS scale_value,
       (v - mean_value) / scale_value AS z
FROM cells
WINDOW w AS (PARTITION BY symbol, column_name)
