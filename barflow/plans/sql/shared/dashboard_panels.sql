-- Every figure and label, per session with a usable model of a feature relation named inputs.
WITH accuracy AS (
    SELECT symbol, session_date, arg_max(predicted_price, bar_time) AS last_prediction,
           avg(prediction_error) AS mae, sqrt(avg(prediction_error ** 2)) AS rmse,
           avg(abs(prediction_error_pct)) AS mape
    FROM {model_scores}
    GROUP BY symbol, session_date
)
SELECT symbol, session_date, n_bars, last_time, last_close, price_change_pct, trend,
       last_prediction AS predicted_price,
       100 * (last_prediction - last_close) / nullif(last_close, 0) AS gap_pct,
       CASE WHEN round(abs(gap_pct), 6) < 2 THEN 'close' WHEN round(abs(gap_pct), 6) < 5 THEN 'caution'
            WHEN gap_pct IS NOT NULL THEN 'miss' END AS gap_tier,
       100 - abs(gap_pct) AS confidence,
       CASE WHEN round(gap_pct, 6) > 0 THEN 'Upward' WHEN gap_pct IS NOT NULL THEN 'Downward' END AS direction,
       rsi, rsi_status, rsi_advice, rsi_signal, last_volume, volume_change_pct, volume_label, mae, rmse, mape,
       CASE WHEN round(mae, 6) < 2 THEN 'Excellent' WHEN round(mae, 6) < 5 THEN 'Good'
            WHEN round(mae, 6) < 10 THEN 'Fair' ELSE 'Poor' END AS mae_grade,
       CASE WHEN round(rmse, 6) < 3 THEN 'Excellent' WHEN round(rmse, 6) < 7 THEN 'Good'
            WHEN round(rmse, 6) < 15 THEN 'Fair' ELSE 'Poor' END AS rmse_grade,
       CASE WHEN round(mape, 6) < 1.5 THEN 'Excellent' WHEN round(mape, 6) < 3 THEN 'Good'
            WHEN round(mape, 6) < 5 THEN 'Fair' WHEN mape IS NOT NULL THEN 'Poor' END AS mape_grade,
       ema_signal, momentum_pct, volume_trend_pct, sentiment_score, sentiment
FROM {market_panels} JOIN accuracy USING (symbol, session_date)
