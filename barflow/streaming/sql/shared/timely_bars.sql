-- The bars of the trades that were reported within ten minutes of their minute's end.
WITH tape AS (SELECT * FROM {priced_trades} WHERE reported_at <= bar_time + INTERVAL 11 MINUTE)
SELECT * FROM {minute_totals}
