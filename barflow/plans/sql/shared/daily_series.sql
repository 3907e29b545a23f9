-- The current bar of each symbol and date.
SELECT * EXCLUDE (row_id)
FROM {daily_rows}
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
