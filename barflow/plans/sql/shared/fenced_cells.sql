-- The daily cells with their symbol's quartiles and fences, and the side of each outlier.
WITH cells AS {daily_cells},
fences AS (
    SELECT symbol, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
           quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM cells
    GROUP BY symbol, column_name
)
SELECT *, CASE WHEN lower_bound - v > 1e-9 THEN 'low' WHEN v - upper_bound > 1e-9 THEN 'high' END AS side
FROM cells JOIN fences USING (symbol, column_name)
