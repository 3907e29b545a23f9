SELECT symbol, session_date, bar_time, close, predicted_price,
       stddev_pop(close - predicted_price) OVER (PARTITION BY symbol, session_date) AS error_std,
       predicted_price - 2 * error_std AS band_lower, predicted_price + 2 * error_std AS band_upper
FROM {scored_bars}
