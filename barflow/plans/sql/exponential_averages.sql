SELECT symbol, trade_date,
       list_reduce(closes, lambda e, x: e + (x - e) * 2 / 6) AS ema_5,
       list_reduce(closes, lambda e, x: e + (x - e) * 2 / 13) AS ema_12,
       list_reduce(closes, lambda e, x: e + (x - e) * 2 / 21) AS ema_20,
       list_reduce(closes, lambda e, x: e + (x - e) * 2 / 27) AS ema_26
FROM (
    SELECT *, list(close) FILTER (close IS NOT NULL) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes
    FROM {daily_series}
)
