SELECT line_id, symbol, trade_date,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM {data_lines}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date NULLS FIRST, line_id)
