SELECT symbol, session_date, n_bars, last_time, first_close, last_close, price_change_pct, trend
FROM {market_figures}
