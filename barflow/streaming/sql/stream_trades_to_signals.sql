WITH bars AS (SELECT *, timezone('America/New_York', bar_time)::DATE AS session_date FROM {timely_bars})
SELECT symbol, session_date, bar_time, close, ema_5, ema_20, rsi,
       CASE WHEN ema_5 - ema_20 > 1e-9 THEN 'Buy' ELSE 'Sell' END AS ema_signal,
       CASE WHEN round(rsi, 6) < 30 THEN 'Buy' WHEN round(rsi, 6) > 70 THEN 'Sell' ELSE 'Hold' END AS rsi_signal
FROM {intraday_indicators}
