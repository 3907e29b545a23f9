SELECT symbol, session_date, ema_5, ema_20, ema_signal FROM {market_figures}
