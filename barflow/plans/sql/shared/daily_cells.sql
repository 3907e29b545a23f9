-- One row per stored daily row and number column, nulls included.
SELECT row_id, symbol, trade_date,
       unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name,
       unnest([open, high, low, close, adj_close, volume::DOUBLE]) AS v
FROM {daily_rows}
