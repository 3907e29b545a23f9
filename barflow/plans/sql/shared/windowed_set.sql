-- The short-window feature set of the current one-minute bars.
WITH moves AS (
    SELECT *, lag(close) OVER w AS p, coalesce(close - lag(close) OVER w, 0) AS d,
           list(close) FILTER (close IS NOT NULL) OVER (w ROWS 4 PRECEDING) AS last_5,
           list(close) FILTER (close IS NOT NULL) OVER (w ROWS 19 PRECEDING) AS last_20
    FROM {sessions}
    WINDOW w AS (PARTITION BY symbol, session_date ORDER BY bar_time)
),
weighted AS (
    SELECT *,
           list_transform(last_5, lambda x, i: pow((len(last_5) - 1) / (len(last_5) + 1), i - 1)) AS by_5,
           list_transform(last_20, lambda x, i: pow((len(last_20) - 1) / (len(last_20) + 1), i - 1)) AS by_20
    FROM moves
)
SELECT symbol, session_date, bar_time, open, high, low, close, volume::DOUBLE AS volume,
       CASE WHEN p IS NULL THEN 0 ELSE close / nullif(p, 0) - 1 END AS returns,
       CASE WHEN p IS NULL THEN 0
            ELSE ln(CASE WHEN close / nullif(p, 0) > 0 THEN close / p END) END AS log_returns,
       high - low AS price_range,
       (high - low) / nullif(open, 0) AS price_range_pct,
       list_avg(last_5) AS sma_5,
       list_avg(last_20) AS sma_20,
       list_sum(list_transform(last_5, lambda x, i: x * by_5[i])) / list_sum(by_5) AS ema_5,
       list_sum(list_transform(last_20, lambda x, i: x * by_20[i])) / list_sum(by_20) AS ema_20,
       CASE WHEN min(d) OVER w14 < 0
            THEN 100 * sum(greatest(d, 0)) OVER w14 / sum(abs(d)) OVER w14 ELSE 0 END AS rsi
FROM weighted
WINDOW w14 AS (PARTITION BY symbol, session_date ORDER BY bar_time ROWS 13 PRECEDING)
