WITH tape AS {priced_trades}
SELECT * FROM {minute_totals}
