SELECT DISTINCT symbol, column_name, n, mean_value, scale_value FROM {scaled_cells}
