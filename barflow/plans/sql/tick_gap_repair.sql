WITH numbered AS (
    SELECT trade_id, symbol, if(isnan(price), NULL, price) AS v,
           row_number() OVER (PARTITION BY symbol ORDER BY traded_at, trade_id) AS i
    FROM (SELECT DISTINCT * FROM trades)
),
neighbours AS (
    SELECT *, last_value(v IGNORE NULLS) OVER up AS a, last_value(v IGNORE NULLS) OVER down AS b,
           max(i) FILTER (v IS NOT NULL) OVER up AS a_at, min(i) FILTER (v IS NOT NULL) OVER down AS b_at
    FROM numbered
    WINDOW up AS (PARTITION BY symbol ORDER BY i), down AS (PARTITION BY symbol ORDER BY i DESC)
)
SELECT trade_id, symbol, i AS trade_no, v IS NULL AS was_missing, a AS filled_price,
       coalesce(v, a + (b - a) * (i - a_at) / nullif(b_at - a_at, 0), a) AS interpolated_price
FROM neighbours
