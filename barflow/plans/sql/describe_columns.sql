SELECT column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name)
LEFT JOIN {daily_cells} USING (column_name)
GROUP BY column_name
