WITH filled AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS c
    FROM {daily_series}
),
gathered AS (
    SELECT symbol, max(trade_date) AS last_date,
           list(c ORDER BY trade_date DESC) AS closes, list(d ORDER BY trade_date DESC)[1:14] AS moves
    FROM (SELECT *, coalesce(c - lag(c) OVER (PARTITION BY symbol ORDER BY trade_date), 0) AS d FROM filled)
    GROUP BY symbol
),
figures AS (
    SELECT symbol, last_date AS trade_date, closes[1] AS close,
           CASE WHEN list_count(closes[1:5]) = 5 THEN list_avg(closes[1:5]) END AS sma_5,
           CASE WHEN list_count(closes[1:20]) = 20 THEN list_avg(closes[1:20]) END AS sma_20,
           CASE WHEN len(moves) = 14
                THEN 100 * list_sum(list_transform(moves, lambda d: greatest(d, 0)))
                     / nullif(list_sum(list_transform(moves, lambda d: abs(d))), 0) END AS rsi
    FROM gathered
)
SELECT *, CASE WHEN round(rsi, 6) < 30 THEN 'Buy' WHEN round(rsi, 6) > 70 THEN 'Sell'
               WHEN rsi IS NOT NULL THEN 'Hold' END AS rsi_signal
FROM figures
