SELECT symbol, trade_date, z['returns'] AS returns, z['log_returns'] AS log_returns,
       z['price_range_pct'] AS price_range_pct, z['sma_5'] AS sma_5, z['sma_20'] AS sma_20,
       z['ema_5'] AS ema_5, z['ema_20'] AS ema_20, z['rsi'] AS rsi, z['bb_upper'] AS bb_upper,
       z['bb_lower'] AS bb_lower, z['k_line'] AS k_line, z['d_line'] AS d_line,
       z['volume_sma_5'] AS volume_sma_5, z['volume_ratio'] AS volume_ratio, z['macd'] AS macd,
       z['macd_signal'] AS macd_signal, z['daily_volatility'] AS daily_volatility, z['atr'] AS atr,
       z['close'] AS close_z, restored_close
FROM {scaled_days}
