SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS row_no, close,
       ln(close) AS log_price,
       CASE WHEN row_no <= floor(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END
           AS split_name
FROM {daily_series}
WHERE close > 0 AND open + high + low + adj_close + volume IS NOT NULL
