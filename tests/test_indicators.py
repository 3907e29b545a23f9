"""Tests for indicators against worked examples and their recursive definitions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.columns import DAILY_INDICATORS
from barflow.functions.series import Series
from barflow.operators import features
from barflow.operators.smoothing import (
    MACD_SPANS,
    decay_factor,
    macd,
    ema_lookback_rows,
    with_ema,
)

BAR_NO_SERIES = Series(("symbol",), ("bar_no",))

CLOSES_WITH_NULLS = st.lists(st.none() | st.floats(-1e4, 1e4), min_size=1, max_size=30)


def create_bars_df(spark, **closes_by_symbol):
    rows = [
        (symbol, bar_no, None if close is None else float(close))
        for symbol, closes in closes_by_symbol.items()
        for bar_no, close in enumerate(closes, start=1)
    ]
    closes = spark.createDataFrame(
        rows[::-1], "symbol string, bar_no int, close double"
    )
    price_exprs = (
        "close AS open",
        "close + 1 AS high",
        "close - 1 AS low",
        "close AS adj_close",
    )
    return closes.selectExpr("*", *price_exprs, "bar_no AS volume")


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index(list(BAR_NO_SERIES.row_key)).sort_index()


def reference_ema(values, span: int) -> np.ndarray:
    ema_values, ema = [], np.nan
    for value in np.array(values, float):
        if not np.isnan(value):
            ema = value if np.isnan(ema) else ema + (value - ema) * 2 / (span + 1)
        ema_values.append(ema)
    return np.array(ema_values)


def test_live_and_windowed_features_match_worked_example(spark):
    bars_df = create_bars_df(spark, A=[10, 12, 11, 13, 15])
    live = to_sorted_pandas(features.live_features(bars_df, BAR_NO_SERIES))
    windowed = to_sorted_pandas(features.windowed_features(bars_df, BAR_NO_SERIES))

    assert list(live["sma_5"]) == pytest.approx([0, 0, 0, 0, 12.2])
    assert list(live["ema_5"]) == pytest.approx(
        [10, 10.666667, 10.777778, 11.518519, 12.679012]
    )
    assert list(windowed["sma_5"]) == pytest.approx([10, 11, 11, 11.5, 12.2])
    assert list(windowed["ema_5"]) == pytest.approx(
        [10, 10.5, 10.714286, 11.014706, 11.402844]
    )
    assert list(windowed["rsi"]) == pytest.approx([0, 0, 66.666667, 80, 85.714286])


def test_rsi_without_losses_is_100_in_live_and_0_in_windowed_features(spark):
    bars_df = create_bars_df(spark, A=range(1, 31))
    assert (
        list(to_sorted_pandas(features.live_features(bars_df, BAR_NO_SERIES))["rsi"])
        == [0] * 13 + [100] * 17
    )
    assert set(
        to_sorted_pandas(features.windowed_features(bars_df, BAR_NO_SERIES))["rsi"]
    ) == {0}


def test_daily_indicators_warm_up_avoid_lookahead_and_handle_constant_series(spark):
    closes = list(50 + np.random.default_rng(0).normal(size=60).cumsum())
    bars_df = create_bars_df(spark, WHOLE=closes, PART=closes[:30], FLAT=[0.1] * 30)
    actual = to_sorted_pandas(
        features.daily_features(bars_df, BAR_NO_SERIES, fill=None)
    )[list(DAILY_INDICATORS)]

    first_valid_bar = actual.loc["WHOLE"].apply(pd.Series.first_valid_index)
    assert first_valid_bar[first_valid_bar > 1].to_dict() == {
        **dict.fromkeys(["returns", "log_returns"], 2),
        **dict.fromkeys(["sma_5", "volume_sma_5", "volume_ratio"], 5),
        **dict.fromkeys(["rsi", "k_line", "atr"], 14),
        "d_line": 16,
        **dict.fromkeys(
            ["sma_20", "bb_middle", "bb_upper", "bb_lower", "volume_sma_20"], 20
        ),
        "daily_volatility": 21,
    }
    pd.testing.assert_frame_equal(
        actual.loc["PART"], actual.loc["WHOLE"][:30], check_exact=True
    )
    flat_row = actual.loc["FLAT"].iloc[-1]
    assert (flat_row["ema_20"], flat_row["macd"], flat_row["macd_signal"]) == (
        0.1,
        0,
        0,
    )
    assert flat_row["bb_upper"] == flat_row["bb_lower"] and np.isnan(flat_row["rsi"])


def test_ema_matches_reference_across_blocks_for_short_and_long_spans(spark):
    rng = np.random.default_rng(1)
    closes = [
        None if rng.random() < 0.05 else 1e4 * rng.lognormal() for _ in range(18_000)
    ]
    spans = (2, 5, 26, 30, 200)

    actual = to_sorted_pandas(
        with_ema(create_bars_df(spark, A=closes), BAR_NO_SERIES, "close", spans)
    )

    for span in spans:
        expected = reference_ema(closes, span)
        np.testing.assert_allclose(actual[f"ema_{span}"], expected, rtol=1e-12)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(CLOSES_WITH_NULLS, min_size=8, max_size=8))
def test_macd_matches_recursive_definition(spark, histories):
    bars_df = create_bars_df(
        spark, **{f"S{i}": closes for i, closes in enumerate(histories)}
    )
    actual = to_sorted_pandas(
        with_ema(bars_df, BAR_NO_SERIES, "close", MACD_SPANS).withColumns(macd())
    )

    for i, closes in enumerate(histories):
        expected_macd = reference_ema(closes, 12) - reference_ema(closes, 26)
        expected_signal = reference_ema(
            np.where(pd.isna(closes), np.nan, expected_macd), 9
        )
        actual_lines = actual.loc[f"S{i}", ["macd", "macd_signal"]].astype(float)
        np.testing.assert_allclose(
            actual_lines.T, [expected_macd, expected_signal], atol=1e-9
        )


@given(st.integers(2, 10_000))
def test_ema_lookback_makes_initial_weight_negligible_without_overflow(span):
    assert 1e-241 < decay_factor(span) ** ema_lookback_rows(span) <= 1e-30
