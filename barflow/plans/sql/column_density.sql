WITH cells AS {daily_cells},
spread AS (
    SELECT symbol, column_name, min(v) AS lowest, max(v) AS highest,
           stddev_samp(v) * pow(count(v), -0.2) AS h
    FROM cells
    GROUP BY symbol, column_name
    HAVING min(v) < max(v)
),
points AS (
    SELECT *, lowest + point_no * (highest - lowest) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM spread)
)
SELECT symbol, column_name, point_no, x,
       avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN cells USING (symbol, column_name)
GROUP BY symbol, column_name, point_no, x
