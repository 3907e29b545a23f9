-- The figures and labels that need no model, per session of a feature relation named inputs.
WITH gathered AS (
    SELECT symbol, session_date, count(*) AS n_bars, max(bar_time) AS last_time,
           list(close ORDER BY bar_time) AS closes, list(volume ORDER BY bar_time) AS volumes,
           arg_max(rsi, bar_time) AS rsi,
           arg_max(ema_5, bar_time) AS ema_5, arg_max(ema_20, bar_time) AS ema_20
    FROM inputs
    GROUP BY symbol, session_date
),
figures AS (
    SELECT *, closes[1] AS first_close, closes[-1] AS last_close,
           volumes[1]::BIGINT AS first_volume, volumes[-1]::BIGINT AS last_volume,
           100 * (closes[-1] - closes[1]) / nullif(closes[1], 0) AS price_change_pct,
           CASE WHEN volumes[1] > 0
                THEN 100 * (volumes[-1] - volumes[1]) / volumes[1] ELSE 0 END AS volume_change_pct,
           CASE WHEN n_bars < 6 THEN 0
                ELSE 100 * (closes[-1] - closes[-5]) / nullif(closes[-5], 0) END AS momentum_pct,
           100 * (volumes[-1] - list_avg(volumes)) / nullif(list_avg(volumes), 0) AS volume_trend_pct,
           (0.4 * momentum_pct + 0.3 * (100 - rsi) + 0.3 * volume_trend_pct) / 100 AS sentiment_score,
           round(rsi, 6) AS level
    FROM gathered
)
SELECT *,
       CASE WHEN round(price_change_pct, 6) > 0.5 THEN 'up' WHEN round(price_change_pct, 6) < -0.5 THEN 'down'
            WHEN price_change_pct IS NOT NULL THEN 'flat' END AS trend,
       CASE WHEN round(volume_change_pct, 6) > 20 THEN 'surge' WHEN round(volume_change_pct, 6) > 0 THEN 'up'
            ELSE 'down' END AS volume_label,
       CASE WHEN level > 70 THEN 'Overbought' WHEN level < 30 THEN 'Oversold' WHEN level > 60 THEN 'Neutral-High'
            WHEN level < 40 THEN 'Neutral-Low' ELSE 'Neutral' END AS rsi_status,
       CASE WHEN level > 70 THEN 'Strong sell signal' WHEN level < 30 THEN 'Strong buy signal'
            WHEN level > 60 THEN 'Moderate sell signal' WHEN level < 40 THEN 'Moderate buy signal'
            ELSE 'Hold signal' END AS rsi_advice,
       CASE WHEN level < 30 THEN 'Buy' WHEN level > 70 THEN 'Sell' ELSE 'Hold' END AS rsi_signal,
       CASE WHEN ema_5 - ema_20 > 1e-9 THEN 'Buy' ELSE 'Sell' END AS ema_signal,
       CASE WHEN round(sentiment_score, 6) > 0.2 THEN 'Bullish'
            WHEN round(sentiment_score, 6) < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS sentiment
FROM figures
