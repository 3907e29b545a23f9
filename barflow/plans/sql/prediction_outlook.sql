SELECT symbol, session_date, last_close, predicted_price, gap_pct, gap_tier, confidence, direction
FROM {snapshots}
