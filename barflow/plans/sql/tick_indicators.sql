WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT trade_id, symbol, price, row_number() OVER w AS trade_no,
           CASE WHEN trade_no >= 20 THEN avg(price) OVER (w ROWS 19 PRECEDING) END AS sma_20
    FROM {priced_trades}
    WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, trade_id)
),
walk AS (
    SELECT trade_id, symbol, trade_no, sma_20,
           price AS e5, price AS e20, price AS e12, price AS e26, 0::DOUBLE AS signal
    FROM numbered
    WHERE trade_no = 1
    UNION ALL
    SELECT n.trade_id, n.symbol, n.trade_no, n.sma_20,
           e5 + (price - e5) * 2 / 6, e20 + (price - e20) * 2 / 21,
           e12 + (price - e12) * 2 / 13 AS fast, e26 + (price - e26) * 2 / 27 AS slow,
           signal + (fast - slow - signal) * 2 / 10
    FROM walk JOIN numbered n ON n.symbol = walk.symbol AND n.trade_no = walk.trade_no + 1
)
SELECT trade_id, symbol, trade_no, sma_20, e5 AS ema_5, e20 AS ema_20, e12 - e26 AS macd,
       signal AS macd_signal
FROM walk
