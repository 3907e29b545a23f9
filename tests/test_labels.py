"""Tests for labels at exact thresholds, within floating-point error of them, and on null input."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from barflow.functions import labels

NOISE = 1e-11

CASES = {
    "rsi_status": (
        labels.rsi_status,
        {
            29.99: "Oversold",
            30 - NOISE: "Neutral-Low",
            40: "Neutral",
            60: "Neutral",
            70 + NOISE: "Neutral-High",
            70.01: "Overbought",
            None: None,
        },
    ),
    "rsi_advice": (
        lambda rsi: labels.rsi_advice(labels.rsi_status(rsi)),
        {
            0: "Strong buy signal",
            50: "Hold signal",
            65: "Moderate sell signal",
            None: None,
        },
    ),
    "rsi_signal": (
        labels.rsi_signal,
        {29: "Buy", 30: "Hold", 70: "Hold", 71: "Sell", None: None},
    ),
    "trend": (
        labels.trend,
        {-0.51: "down", -0.5: "flat", 0.5 + NOISE: "flat", 0.51: "up"},
    ),
    "volume": (
        labels.volume_label,
        {0: "down", 0.1: "up", 20 + NOISE: "up", 21: "surge"},
    ),
    "gap_tier": (
        labels.gap_tier,
        {-1.9: "close", 2 - NOISE: "caution", -5: "miss", None: None},
    ),
    "direction": (labels.direction, {NOISE: "Downward", 0.01: "Upward", None: None}),
    "grade": (
        partial(labels.grade, "mae"),
        {1: "Excellent", 2: "Good", 5: "Fair", 10: "Poor"},
    ),
    "sentiment": (
        labels.sentiment,
        {-0.21: "Bearish", 0.2: "Neutral", 0.3: "Bullish", None: "Neutral"},
    ),
    "ema_signal": (
        lambda fast_ema: labels.ema_signal(fast_ema, lit(1.0)),
        {1: "Sell", 1 + NOISE: "Sell", 1.001: "Buy"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_label_thresholds(spark, case):
    label_fn, expected = CASES[case]
    row = (
        spark.range(1)
        .select(*(label_fn(lit(x).cast("double")) for x in expected))
        .first()
    )
    assert list(row) == list(expected.values())
