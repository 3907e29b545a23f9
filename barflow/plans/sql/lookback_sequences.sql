SELECT symbol, trade_date, row_number() OVER w - 60 AS sequence_no, lag(trade_date, 60) OVER w AS first_date,
       CASE WHEN sequence_no <= floor(0.8 * (count(*) OVER (PARTITION BY symbol) - 60))
            THEN 'train' ELSE 'validation' END AS split_name,
       list([z['returns'], z['log_returns'], z['price_range_pct'], z['sma_5'], z['sma_20'], z['ema_5'],
             z['ema_20'], z['rsi'], z['bb_upper'], z['bb_lower'], z['k_line'], z['d_line'],
             z['volume_sma_5'], z['volume_ratio'], z['macd'], z['macd_signal'], z['daily_volatility'],
             z['atr']]) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS inputs,
       z['close'] AS target
FROM {scaled_days}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY sequence_no > 0
