-- One row per day, with a map from column name to z-score and the close restored from its own.
SELECT symbol, trade_date, map_from_entries(list((column_name, z))) AS z,
       max(z * scale_value + mean_value) FILTER (column_name = 'close') AS restored_close
FROM {scaled_cells}
GROUP BY symbol, trade_date
