WITH differences AS (
    SELECT symbol,
           unnest(['returns', 'log_returns', 'price_range', 'price_range_pct', 'sma_5', 'sma_20', 'ema_5',
                   'ema_20', 'rsi']) AS feature,
           abs(unnest([a.returns - b.returns, a.log_returns - b.log_returns, a.price_range - b.price_range,
                       a.price_range_pct - b.price_range_pct, a.sma_5 - b.sma_5, a.sma_20 - b.sma_20,
                       a.ema_5 - b.ema_5, a.ema_20 - b.ema_20, a.rsi - b.rsi])) AS distance
    FROM {live_set} a JOIN {windowed_set} b USING (symbol, bar_time)
)
SELECT symbol, feature, count(*) AS n_bars, count(*) - count(gap) AS n_missing,
       count(*) FILTER (gap > 0) AS n_different, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (SELECT *, CASE WHEN distance < 1e-7 THEN 0 ELSE distance END AS gap FROM differences)
GROUP BY symbol, feature
