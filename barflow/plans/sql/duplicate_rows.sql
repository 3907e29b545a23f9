SELECT row_id,
       min(row_id) OVER (PARTITION BY symbol, trade_date, open, high, low, close, adj_close, volume)
           AS first_row_id,
       * EXCLUDE (row_id)
FROM {daily_rows}
QUALIFY row_id > first_row_id
