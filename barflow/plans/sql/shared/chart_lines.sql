-- The chart lines of each symbol's latest session.
SELECT symbol, session_date, bar_time, close, predicted_price,
       predicted_price - 2 * stddev_pop(close - predicted_price) OVER w AS band_lower,
       predicted_price + 2 * stddev_pop(close - predicted_price) OVER w AS band_upper,
       ema_5, ema_20, rsi, volume, volume > avg(volume) OVER w AS is_above
FROM {scored_bars}
WINDOW w AS (PARTITION BY symbol, session_date)
QUALIFY session_date = max(session_date) OVER (PARTITION BY symbol)
