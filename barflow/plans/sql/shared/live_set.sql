-- The live feature set of the current one-minute bars.
WITH bars AS {sessions}
SELECT * FROM {intraday_indicators}
