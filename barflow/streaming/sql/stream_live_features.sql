WITH bars AS {accepted_bars}
SELECT symbol, session_date, bar_time, update_id, f.* EXCLUDE (symbol, session_date, bar_time)
FROM {intraday_indicators} f JOIN bars USING (symbol, session_date, bar_time)
