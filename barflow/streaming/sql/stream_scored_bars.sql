WITH bars AS {accepted_bars},
inputs AS {intraday_indicators}
SELECT symbol, session_date, bar_time, close, predicted_price, prediction_error, prediction_error_pct,
       avg(prediction_error) OVER w AS running_mae, sqrt(avg(prediction_error ** 2) OVER w) AS running_rmse
FROM {model_scores}
WINDOW w AS (PARTITION BY symbol, session_date ORDER BY bar_time)
