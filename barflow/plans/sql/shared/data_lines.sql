-- The typed data lines.
SELECT line_id, symbol, dates[1] AS trade_date, numbers[2] AS open, numbers[3] AS high,
       numbers[4] AS low, numbers[5] AS close, numbers[6] AS adj_close, numbers[7] AS volume
FROM {line_fields}
WHERE status = 'data'
