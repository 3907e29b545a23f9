-- The bars of a relation named tape, which the enclosing statement defines.
SELECT symbol, bar_time, first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY traded_at, trade_id) AS close,
       coalesce(sum(shares), 0)::BIGINT AS volume, count(*) AS n_trades
FROM tape
GROUP BY symbol, bar_time
