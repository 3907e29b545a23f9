SELECT model_name, symbol, trade_date, split_name, y AS actual, p AS predicted, e AS residual,
       abs(e) AS prediction_error, 100 * abs(e) / nullif(y, 0) AS prediction_error_pct
FROM {pairs}
