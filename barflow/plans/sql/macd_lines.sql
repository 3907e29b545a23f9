WITH lines AS (
    SELECT symbol, trade_date, close,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 13)
               - list_reduce(closes, lambda e, x: e + (x - e) * 2 / 27) AS macd
    FROM (
        SELECT *, list(close) FILTER (close IS NOT NULL) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes
        FROM {daily_series}
    )
)
SELECT symbol, trade_date, macd,
       list_reduce(list(macd) FILTER (close IS NOT NULL) OVER (PARTITION BY symbol ORDER BY trade_date),
                   lambda e, x: e + (x - e) * 2 / 10) AS macd_signal
FROM lines
