-- Each trade with a price above 0 once, with the start of its minute.
SELECT DISTINCT *, date_trunc('minute', traded_at) AS bar_time
FROM trades
WHERE price > 0 AND NOT isnan(price)
