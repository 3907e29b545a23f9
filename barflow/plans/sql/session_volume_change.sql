SELECT symbol, session_date, first_volume, last_volume, volume_change_pct, volume_label FROM {market_figures}
