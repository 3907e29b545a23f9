-- Leaves out prediction_time, which is the time of the run.
SELECT symbol, bar_time, close, predicted_price, prediction_error, prediction_error_pct
FROM {scored_bars}
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol)
