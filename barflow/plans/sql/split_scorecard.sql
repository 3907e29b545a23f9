SELECT model_name, symbol, coalesce(split_name, 'unknown') AS split_name, count(*) AS n,
       sqrt(avg(e * e)) AS rmse, CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2
FROM {pairs}
GROUP BY 1, 2, 3
