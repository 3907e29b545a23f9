WITH cells AS (
    SELECT line_id, symbol, trade_date, i,
           unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS name,
           unnest([open, high, low, close, adj_close, volume]) AS v
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY line_id) AS i FROM {data_lines})
),
bridged AS (
    SELECT *, last_value(v IGNORE NULLS) OVER up AS a, last_value(v IGNORE NULLS) OVER down AS b,
           max(i) FILTER (v IS NOT NULL) OVER up AS a_at, min(i) FILTER (v IS NOT NULL) OVER down AS b_at,
           coalesce(v, a + (b - a) * (i - a_at) / nullif(b_at - a_at, 0), a) AS filled
    FROM cells
    WINDOW up AS (PARTITION BY symbol, name ORDER BY i), down AS (PARTITION BY symbol, name ORDER BY i DESC)
)
SELECT line_id, symbol, trade_date,
       max(filled) FILTER (name = 'open') AS open, max(filled) FILTER (name = 'high') AS high,
       max(filled) FILTER (name = 'low') AS low, max(filled) FILTER (name = 'close') AS close,
       max(filled) FILTER (name = 'adj_close') AS adj_close, max(filled) FILTER (name = 'volume') AS volume
FROM bridged
GROUP BY line_id, symbol, trade_date
