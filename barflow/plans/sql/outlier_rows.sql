SELECT row_id, column_name, symbol, trade_date, v AS outlier_value, side,
       row_number() OVER (PARTITION BY symbol, column_name ORDER BY trade_date NULLS LAST, row_id)
           AS example_no
FROM {fenced_cells}
WHERE side IS NOT NULL
