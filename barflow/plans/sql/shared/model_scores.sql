-- Predictions for a relation named inputs, which the enclosing statement defines.
SELECT *, abs(predicted_price - close) AS prediction_error,
       100 * abs(predicted_price - close) / nullif(close, 0) AS prediction_error_pct
FROM (
    SELECT inputs.*,
           list_reduce([intercept] || list_transform(features, lambda f, i: coefficients[i] * CASE f
               WHEN 'close' THEN close WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
               WHEN 'volume' THEN volume WHEN 'returns' THEN returns WHEN 'log_returns' THEN log_returns
               WHEN 'price_range' THEN price_range WHEN 'price_range_pct' THEN price_range_pct
               WHEN 'sma_5' THEN sma_5 WHEN 'sma_20' THEN sma_20 WHEN 'ema_5' THEN ema_5
               WHEN 'ema_20' THEN ema_20 WHEN 'rsi' THEN rsi END), lambda a, b: a + b) AS predicted_price
    FROM inputs JOIN {checked_models} USING (symbol)
    WHERE status = 'ok'
)
