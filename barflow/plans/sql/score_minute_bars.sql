-- Leaves out prediction_time, which is the time of the run.
SELECT symbol, session_date, bar_time, close, predicted_price, prediction_error, prediction_error_pct
FROM {scored_bars}
