-- Each model's current prediction p beside the current close y, and whether both moved alike.
SELECT model_name, symbol, trade_date, split_name, close AS y, predicted AS p, close - predicted AS e,
       sign(close - lag(close) OVER w) = sign(predicted - lag(predicted) OVER w) AS is_hit
FROM (
    SELECT * FROM desk_predictions
    QUALIFY row_number() OVER (PARTITION BY model_name, symbol, trade_date ORDER BY prediction_id DESC) = 1
) JOIN {daily_series} USING (symbol, trade_date)
WHERE close IS NOT NULL AND NOT isnan(predicted)
WINDOW w AS (PARTITION BY model_name, symbol ORDER BY trade_date)
