SELECT symbol, trade_date, close / nullif(p, 0) - 1 AS returns,
       ln(CASE WHEN close > 0 AND p > 0 THEN close / p END) AS log_returns, high - low AS price_range,
       (high - low) / nullif(close, 0) AS range_over_close, (high - low) / nullif(open, 0) AS range_over_open
FROM {daily_moves}
