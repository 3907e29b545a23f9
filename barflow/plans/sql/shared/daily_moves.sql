-- The daily series with each bar's number, the previous close p and the move d.
SELECT *, row_number() OVER w AS row_no, lag(close) OVER w AS p,
       coalesce(close - lag(close) OVER w, 0) AS d
FROM {daily_series}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
