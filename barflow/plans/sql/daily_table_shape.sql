SELECT unnest(range(1, 11))::INTEGER AS column_no,
       unnest(['row_id', 'symbol', 'trade_date', 'open', 'high', 'low', 'close', 'adj_close', 'volume',
               'loaded_at']) AS column_name,
       unnest(['bigint', 'string', 'date', 'double', 'double', 'double', 'double', 'double', 'bigint',
               'timestamp']) AS column_type,
       column_type IN ('bigint', 'double') AS is_numeric, n_rows, 10 AS n_columns
FROM (SELECT count(*) AS n_rows FROM daily_bars)
