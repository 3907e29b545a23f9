WITH delivered AS {daily_series},
rolled_up AS (
    SELECT symbol, session_date AS trade_date,
           first(open ORDER BY bar_time) FILTER (open IS NOT NULL) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY bar_time) FILTER (close IS NOT NULL) AS close,
           NULL::DOUBLE AS adj_close, sum(volume)::BIGINT AS volume
    FROM {sessions}
    GROUP BY symbol, session_date
)
SELECT *, 'daily' AS origin FROM delivered
UNION ALL
SELECT *, 'session' FROM rolled_up ANTI JOIN delivered USING (symbol, trade_date)
