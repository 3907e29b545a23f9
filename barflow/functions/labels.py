"""Categorical labels for the numeric values in the dashboard and signal tables.

A null value gets a null label unless documented otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from barflow.functions.numbers import EPSILON

RSI_OVERSOLD = 30
RSI_LOW = 40
RSI_HIGH = 60
RSI_OVERBOUGHT = 70

# The advice shown for each RSI status.
RSI_ADVICE = {
    "Overbought": "Strong sell signal",
    "Oversold": "Strong buy signal",
    "Neutral-High": "Moderate sell signal",
    "Neutral-Low": "Moderate buy signal",
    "Neutral": "Hold signal",
}

# An error metric gets the first grade whose threshold it is below.
GRADES = ("Excellent", "Good", "Fair", "Poor")
GRADE_THRESHOLDS = {"mae": (2, 5, 10), "rmse": (3, 7, 15), "mape": (1.5, 3, 5)}

# The dashboard description of each grade.
GRADE_DESCRIPTIONS = {
    "Excellent": "High accuracy",
    "Good": "Moderate accuracy",
    "Fair": "Acceptable accuracy",
    "Poor": "Low accuracy",
}

# Signals that predict a price increase or decrease, respectively.
RISING_SIGNALS = ("Buy", "Upward", "Bullish")
FALLING_SIGNALS = ("Sell", "Downward", "Bearish")

# Tiers and thresholds for the absolute percentage gap between prediction and price.
GAP_TIERS = ("close", "caution", "miss")
GAP_THRESHOLDS = (2, 5)

TREND_THRESHOLD_PCT = 0.5
VOLUME_SURGE_PCT = 20
SENTIMENT_THRESHOLD = 0.2


def _round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that a value exactly on a threshold never crosses it."""
    return F.round(value, 6)


def _label_by_thresholds(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    cases = [
        when(value < threshold, label) for threshold, label in zip(thresholds, labels)
    ]
    return coalesce(*cases, when(value.isNotNull(), labels[-1]))


def _label_by_range(
    value: Column, low: float, high: float, labels: Sequence[str]
) -> Column:
    below, between, above = labels
    value = _round_for_comparison(value)
    return (
        when(value < low, below)
        .when(value > high, above)
        .when(value.isNotNull(), between)
    )


def _lookup_text(mapping: dict[str, str], label: Column) -> Column:
    lookup = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return try_element_at(lookup, label)


def trend(change_pct: Column, limit: float = TREND_THRESHOLD_PCT) -> Column:
    """Return ``up`` or ``down`` for a price change beyond ``limit`` percent, otherwise ``flat``."""
    return _label_by_range(change_pct, -limit, limit, ("down", "flat", "up"))


def volume_label(change_pct: Column) -> Column:
    """Label a volume change as ``surge``, ``up`` or ``down``. Zero change is ``down``."""
    change = _round_for_comparison(change_pct)
    surge = when(change > VOLUME_SURGE_PCT, "surge")
    return surge.when(change > 0, "up").when(change <= 0, "down")


def gap_tier(gap_pct: Column) -> Column:
    """Return the tier for the absolute percentage gap between prediction and price."""
    return _label_by_thresholds(
        F.abs(_round_for_comparison(gap_pct)), GAP_THRESHOLDS, GAP_TIERS
    )


def direction(gap_pct: Column) -> Column:
    """Return ``Upward`` if the prediction is above the price, otherwise ``Downward``."""
    gap = _round_for_comparison(gap_pct)
    return when(gap > 0, "Upward").when(gap <= 0, "Downward")


def grade(measure: str, value: Column) -> Column:
    """Return the grade for a model's ``mae``, ``rmse`` or ``mape``."""
    return _label_by_thresholds(
        _round_for_comparison(value), GRADE_THRESHOLDS[measure], GRADES
    )


def grade_description(model_grade: Column) -> Column:
    """Look up the description for a label returned by ``grade``."""
    return _lookup_text(GRADE_DESCRIPTIONS, model_grade)


def rsi_status(rsi: Column) -> Column:
    """Classify the RSI into one of five zones, from ``Oversold`` to ``Overbought``."""
    rounded_rsi = _round_for_comparison(rsi)
    return (
        when(rounded_rsi > RSI_OVERBOUGHT, "Overbought")
        .when(rounded_rsi < RSI_OVERSOLD, "Oversold")
        .otherwise(
            _label_by_range(
                rsi, RSI_LOW, RSI_HIGH, ("Neutral-Low", "Neutral", "Neutral-High")
            )
        )
    )


def rsi_advice(status: Column) -> Column:
    """Look up the advice for a label returned by ``rsi_status``."""
    return _lookup_text(RSI_ADVICE, status)


def rsi_signal(rsi: Column) -> Column:
    """Return ``Buy`` when oversold, ``Sell`` when overbought, otherwise ``Hold``."""
    return _label_by_range(rsi, RSI_OVERSOLD, RSI_OVERBOUGHT, ("Buy", "Hold", "Sell"))


def ema_signal(fast_ema: Column, slow_ema: Column) -> Column:
    """Return ``Buy`` when the fast EMA is above the slow EMA, otherwise ``Sell``."""
    spread = fast_ema - slow_ema
    return when(spread > EPSILON, "Buy").when(spread <= EPSILON, "Sell")


def sentiment(score: Column) -> Column:
    """Label a score as ``Bullish``, ``Bearish`` or ``Neutral``. A null score is ``Neutral``."""
    label = _label_by_range(
        score,
        -SENTIMENT_THRESHOLD,
        SENTIMENT_THRESHOLD,
        ("Bearish", "Neutral", "Bullish"),
    )
    return coalesce(label, lit("Neutral"))
