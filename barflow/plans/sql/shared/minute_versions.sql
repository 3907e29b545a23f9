-- Every distinct version of every one-minute bar, with its New York date and null for NaN.
SELECT DISTINCT symbol, timezone('America/New_York', bar_time)::DATE AS session_date, bar_time, update_id,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, volume, fetched_at
FROM minute_bars
