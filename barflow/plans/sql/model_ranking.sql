WITH tested AS (SELECT * FROM {pairs} WHERE split_name = 'test'),
competitors AS (SELECT symbol, count(DISTINCT model_name) AS n_models FROM tested GROUP BY symbol),
common AS (
    SELECT * FROM tested JOIN competitors USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY symbol, trade_date) = n_models
)
SELECT model_name, symbol, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       row_number() OVER (PARTITION BY symbol ORDER BY round(rmse, 6), model_name)::INTEGER AS model_rank
FROM common
GROUP BY model_name, symbol
