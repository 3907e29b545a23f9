SELECT forecast_id, symbol, count(e) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
       100 * avg(abs(e / nullif(actual, 0))) AS mape
FROM (SELECT DISTINCT forecast_id, symbol FROM desk_forecasts)
LEFT JOIN (SELECT forecast_id, actual, actual - forecast AS e FROM {forecast_steps}) USING (forecast_id)
GROUP BY forecast_id, symbol
