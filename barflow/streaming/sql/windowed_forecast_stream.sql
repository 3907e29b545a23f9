WITH inputs AS {windowed_set}
SELECT symbol, bar_time, predicted_price, close AS actual_price, prediction_error, prediction_error_pct
FROM {model_scores}
QUALIFY session_date = max(session_date) OVER (PARTITION BY symbol)
