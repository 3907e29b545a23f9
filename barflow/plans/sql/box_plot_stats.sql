SELECT symbol, column_name, count(v) AS n, least(q1, min(v) FILTER (side IS NULL)) AS whisker_low,
       q1, q2, q3, greatest(q3, max(v) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS n_below, count(*) FILTER (side = 'high') AS n_above
FROM {fenced_cells}
WHERE v IS NOT NULL
GROUP BY symbol, column_name, q1, q2, q3
