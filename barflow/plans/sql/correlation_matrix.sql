WITH correlated AS (
    SELECT column1 AS column_name, column2,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM {cell_pairs}
    GROUP BY column1, column2
)
SELECT column_name,
       max(r) FILTER (column2 = 'open') AS open, max(r) FILTER (column2 = 'high') AS high,
       max(r) FILTER (column2 = 'low') AS low, max(r) FILTER (column2 = 'close') AS close,
       max(r) FILTER (column2 = 'adj_close') AS adj_close, max(r) FILTER (column2 = 'volume') AS volume
FROM (SELECT unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name)
LEFT JOIN correlated USING (column_name)
GROUP BY column_name
