SELECT symbol, coalesce(m.status, 'missing') AS status,
       CASE WHEN m.status = 'ok' THEN len(features)::INTEGER END AS n_features,
       CASE WHEN m.status = 'ok' THEN coalesce(array_to_string(features, ','), '') END AS feature_list,
       CASE WHEN m.status = 'ok' THEN intercept END AS intercept
FROM {checked_models} m FULL JOIN (SELECT DISTINCT symbol FROM minute_bars) USING (symbol)
