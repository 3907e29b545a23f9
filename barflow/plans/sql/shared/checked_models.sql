-- The deployed models with their status.
SELECT *, CASE
    WHEN intercept IS NULL OR isnan(intercept) OR features IS NULL OR coefficients IS NULL
         OR len(features) <> len(coefficients)
         OR len(list_filter(features, lambda f: f IS NULL)) > 0
         OR len(list_filter(coefficients, lambda c: c IS NULL OR isnan(c))) > 0 THEN 'incomplete'
    WHEN NOT list_has_all(['close', 'open', 'high', 'low', 'volume', 'returns', 'log_returns',
                           'price_range', 'price_range_pct', 'sma_5', 'sma_20', 'ema_5', 'ema_20', 'rsi'],
                          features) THEN 'unknown_feature'
    ELSE 'ok' END AS status
FROM linear_models
