-- Leaves out run_stamp, which is the time of the run.
SELECT model_name, symbol, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(abs(e / nullif(y, 0))) AS mape,
       CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2,
       100 * avg(is_hit::INTEGER) AS directional_accuracy,
       min(y) AS actual_min, max(y) AS actual_max, min(p) AS predicted_min, max(p) AS predicted_max,
       stddev_pop(e) AS error_std, avg(e) AS error_mean, median(e) AS error_median
FROM {pairs}
GROUP BY model_name, symbol
