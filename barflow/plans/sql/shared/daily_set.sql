-- The daily feature table.
WITH filled AS (
    SELECT symbol, trade_date,
           last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
           last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
           last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
           last_value(volume::DOUBLE IGNORE NULLS) OVER w AS volume
    FROM {daily_series}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
moves AS (
    SELECT *, lag(close) OVER w AS p, coalesce(close - lag(close) OVER w, 0) AS d,
           close / nullif(lag(close) OVER w, 0) - 1 AS returns,
           CASE WHEN count(low) OVER w14 = 14 AND count(high) OVER w14 = 14
                THEN 100 * (close - min(low) OVER w14)
                     / nullif(max(high) OVER w14 - min(low) OVER w14, 0) END AS k_line,
           list(close) FILTER (close IS NOT NULL) OVER w AS closes
    FROM filled
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
           w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
),
smoothed AS (
    SELECT * EXCLUDE (closes),
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 6) AS ema_5,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 21) AS ema_20,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 13)
               - list_reduce(closes, lambda e, x: e + (x - e) * 2 / 27) AS macd
    FROM moves
),
raw AS (
    SELECT symbol, trade_date, open, high, low, close, adj_close, volume, returns,
           ln(CASE WHEN close > 0 THEN close END) - ln(CASE WHEN p > 0 THEN p END) AS log_returns,
           high - low AS price_range,
           (high - low) / nullif(close, 0) AS price_range_pct,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
           ema_5, ema_20,
           CASE WHEN count(*) OVER w14 = 14
                THEN 100 * avg(greatest(d, 0)) OVER w14 / nullif(avg(abs(d)) OVER w14, 0) END AS rsi,
           sma_20 AS bb_middle,
           sma_20 + 2 * stddev_samp(close) OVER w20 AS bb_upper,
           sma_20 - 2 * stddev_samp(close) OVER w20 AS bb_lower,
           k_line,
           CASE WHEN count(k_line) OVER w3 = 3 THEN avg(k_line) OVER w3 END AS d_line,
           CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_sma_5,
           CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_sma_20,
           volume / nullif(volume_sma_5, 0) AS volume_ratio,
           macd, macd AS ema_12,
           list_reduce(list(macd) FILTER (macd IS NOT NULL) OVER w,
                       lambda e, x: e + (x - e) * 2 / 10) AS macd_signal,
           CASE WHEN count(returns) OVER w20 = 20 THEN stddev_samp(returns) OVER w20 END AS daily_volatility,
           CASE WHEN count(greatest(high - low, abs(high - p), abs(low - p))) OVER w14 = 14
                THEN avg(greatest(high - low, abs(high - p), abs(low - p))) OVER w14 END AS atr
    FROM smoothed
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
           w3 AS (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING),
           w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
           w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING),
           w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT symbol, trade_date, coalesce(COLUMNS(* EXCLUDE (symbol, trade_date)), 0)
FROM raw
