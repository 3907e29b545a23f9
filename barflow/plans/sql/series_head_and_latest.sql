SELECT symbol, trade_date, row_no, count(*) OVER (PARTITION BY symbol) AS n_rows,
       row_no = n_rows AS is_latest, open, high, low, close, adj_close, volume
FROM {daily_moves}
QUALIFY row_no <= 5 OR is_latest
