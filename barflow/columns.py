"""Column names shared across jobs, in the order used by tables and models."""

PRICES = ("open", "high", "low", "close")
MINUTE_VALUES = (*PRICES, "volume")
DAILY_VALUES = (*PRICES, "adj_close", "volume")
DAILY_FIELDS = ("trade_date", *DAILY_VALUES)

INTRADAY_INDICATORS = (
    "returns",
    "log_returns",
    "price_range",
    "price_range_pct",
    "sma_5",
    "sma_20",
    "ema_5",
    "ema_20",
    "rsi",
)

DAILY_INDICATORS = (
    *INTRADAY_INDICATORS,
    "bb_middle",
    "bb_upper",
    "bb_lower",
    "k_line",
    "d_line",
    "volume_sma_5",
    "volume_sma_20",
    "volume_ratio",
    "macd",
    "ema_12",
    "macd_signal",
    "daily_volatility",
    "atr",
)

# Input features for the linear models.
LINEAR_INPUTS = ("open", "high", "low", "volume", *INTRADAY_INDICATORS)

# Daily input features for the recurrent models.
SEQUENCE_INPUTS = (
    "returns",
    "log_returns",
    "price_range_pct",
    "sma_5",
    "sma_20",
    "ema_5",
    "ema_20",
    "rsi",
    "bb_upper",
    "bb_lower",
    "k_line",
    "d_line",
    "volume_sma_5",
    "volume_ratio",
    "macd",
    "macd_signal",
    "daily_volatility",
    "atr",
)
