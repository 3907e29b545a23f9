SELECT symbol, session_date, rsi, rsi_status, rsi_advice, rsi_signal FROM {market_figures}
