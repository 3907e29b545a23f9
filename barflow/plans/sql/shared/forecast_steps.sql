-- Each forecast element beside the bar that it is about.
SELECT forecast_id, step::INTEGER AS step, symbol, trade_date, close AS actual,
       if(isnan(horizon[step].forecast), NULL, horizon[step].forecast) AS forecast,
       if(isnan(horizon[step].lower_bound), NULL, horizon[step].lower_bound) AS lower_bound,
       if(isnan(horizon[step].upper_bound), NULL, horizon[step].upper_bound) AS upper_bound
FROM (
    SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY trade_date) AS step
    FROM (SELECT DISTINCT * FROM desk_forecasts) JOIN {daily_series} USING (symbol)
    WHERE trade_date > origin_date
)
WHERE step <= len(horizon)
