SELECT symbol, count(*) AS n_rows,
       count(DISTINCT row(trade_date, open, high, low, close, adj_close, volume)) AS n_distinct,
       n_rows - n_distinct AS n_duplicates
FROM {daily_rows}
GROUP BY symbol
