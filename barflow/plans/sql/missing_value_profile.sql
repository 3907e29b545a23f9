SELECT symbol, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
       100 * n_missing / n_rows AS missing_pct
FROM (
    SELECT symbol, column_name, v IS NULL AS is_missing FROM {daily_cells}
    UNION ALL
    SELECT symbol, 'trade_date', trade_date IS NULL FROM daily_bars
)
GROUP BY symbol, column_name
