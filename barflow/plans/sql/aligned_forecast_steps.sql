SELECT *, CASE WHEN actual + lower_bound + upper_bound IS NOT NULL
               THEN actual BETWEEN lower_bound AND upper_bound END AS is_inside
FROM {forecast_steps}
