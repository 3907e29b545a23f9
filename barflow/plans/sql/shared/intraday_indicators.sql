-- The live feature set of a relation named bars, which the enclosing statement defines.
WITH moves AS (
    SELECT *, row_number() OVER w AS bar_no, lag(close) OVER w AS p,
           coalesce(close - lag(close) OVER w, 0) AS d,
           list(close) FILTER (close IS NOT NULL) OVER w AS closes
    FROM bars
    WINDOW w AS (PARTITION BY symbol, session_date ORDER BY bar_time)
),
raw AS (
    SELECT symbol, session_date, bar_time, open, high, low, close, volume::DOUBLE AS volume,
           close / nullif(p, 0) - 1 AS returns,
           ln(CASE WHEN close / nullif(p, 0) > 0 THEN close / p END) AS log_returns,
           high - low AS price_range,
           (high - low) / nullif(open, 0) AS price_range_pct,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 6) AS ema_5,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 21) AS ema_20,
           CASE WHEN bar_no >= 14
                THEN 100 * sum(greatest(d, 0)) OVER w14 / nullif(sum(abs(d)) OVER w14, 0) END AS rsi
    FROM moves
    WINDOW w5 AS (PARTITION BY symbol, session_date ORDER BY bar_time ROWS 4 PRECEDING),
           w14 AS (PARTITION BY symbol, session_date ORDER BY bar_time ROWS 13 PRECEDING),
           w20 AS (PARTITION BY symbol, session_date ORDER BY bar_time ROWS 19 PRECEDING)
)
SELECT symbol, session_date, bar_time,
       coalesce(COLUMNS(* EXCLUDE (symbol, session_date, bar_time)), 0)
FROM raw
