WITH replayed AS (
    SELECT *, lead(close) OVER w AS next_close, list(close) OVER w AS closes,
           avg(volume) OVER w AS mean_volume
    FROM {scored_bars}
    WINDOW w AS (PARTITION BY symbol, session_date ORDER BY bar_time)
),
figures AS (
    SELECT *, if(len(closes) < 6, 0, 100 * (close - closes[-5]) / nullif(closes[-5], 0)) AS momentum,
           100 * (volume - mean_volume) / nullif(mean_volume, 0) AS volume_trend,
           round((0.4 * momentum + 0.3 * (100 - rsi) + 0.3 * volume_trend) / 100, 6) AS score
    FROM replayed
    WHERE close > 0 AND next_close > 0
),
signals AS (
    SELECT symbol, close, next_close,
           unnest(['ema_signal', 'rsi_signal', 'direction', 'sentiment']) AS signal_name,
           unnest([
               if(ema_5 - ema_20 > 1e-9, 'Buy', 'Sell'),
               CASE WHEN round(rsi, 6) < 30 THEN 'Buy' WHEN round(rsi, 6) > 70 THEN 'Sell' ELSE 'Hold' END,
               if(round(100 * (predicted_price - close) / close, 6) > 0, 'Upward', 'Downward'),
               CASE WHEN score > 0.2 THEN 'Bullish' WHEN score < -0.2 THEN 'Bearish' ELSE 'Neutral' END
           ]) AS signal_value
    FROM figures
)
SELECT symbol, signal_name, signal_value, count(*) AS n_bars,
       CASE WHEN signal_value IN ('Buy', 'Upward', 'Bullish') THEN count(*) FILTER (next_close > close)
            WHEN signal_value IN ('Sell', 'Downward', 'Bearish') THEN count(*) FILTER (next_close < close)
            END AS n_hits,
       100 * n_hits / n_bars AS hit_pct,
       avg(100 * (next_close - close) / close) AS mean_return_pct
FROM signals
GROUP BY symbol, signal_name, signal_value
