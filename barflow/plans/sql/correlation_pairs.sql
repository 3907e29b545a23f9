SELECT symbol, column1, column2, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM {cell_pairs}
GROUP BY symbol, column1, column2
