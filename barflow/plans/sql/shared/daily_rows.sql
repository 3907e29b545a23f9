-- Every stored daily row, with null for NaN.
SELECT row_id, symbol, trade_date,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, if(isnan(adj_close), NULL, adj_close) AS adj_close, volume
FROM daily_bars
