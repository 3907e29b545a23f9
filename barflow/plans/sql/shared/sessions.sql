-- The current version of each one-minute bar.
SELECT *
FROM {minute_versions}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY update_id DESC) = 1
