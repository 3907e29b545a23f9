SELECT line_id, symbol, status, trade_date, open, high, low, close, adj_close, volume,
       CASE WHEN status = 'data' THEN 6 - list_count([open, high, low, close, adj_close, volume])
                                      + (trade_date IS NULL)::INTEGER END::INTEGER AS n_missing
FROM {line_fields} LEFT JOIN {data_lines} USING (line_id, symbol)
