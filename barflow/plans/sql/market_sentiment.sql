SELECT symbol, session_date, rsi, momentum_pct, volume_trend_pct, sentiment_score, sentiment
FROM {market_figures}
