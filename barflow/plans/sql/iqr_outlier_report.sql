SELECT symbol, column_name, count(*) AS n_rows, lower_bound, upper_bound, count(side) AS n_outliers,
       100 * n_outliers / n_rows AS outlier_pct
FROM {fenced_cells}
GROUP BY symbol, column_name, lower_bound, upper_bound
