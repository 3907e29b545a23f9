"""Small test cases with expected values computed by hand or with NumPy, independent of our SQL."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from barflow.plans import dashboard, evaluation, profiling
from barflow.sources import tables
from tests.support import append_input_file, utc

DAYS = [date(2024, 3, day) for day in (1, 4, 5, 6, 7)]
OPENS = [4.0, 3.0, None, 1.0, 9.0]
CLOSES = [10.0, 12.0, 12.0, 11.0, 18.0]

MINUTE_CLOSES = [100.0, 100.0, 104.0, 102.0, 108.0, 110.0]
MINUTE_VOLUMES = [10, 10, 10, 10, 20, 60]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    now = utc("2024-03-09")

    def append_with_ids(table: tables.InputTable, rows: list[tuple]) -> None:
        append_input_file(
            data_dir, table, [(row_id, *row) for row_id, row in enumerate(rows)]
        )

    daily_prices = zip(DAYS, OPENS, CLOSES)
    append_with_ids(
        tables.DAILY_BARS,
        [("A", day, o, 2 * c, -c, c, c, 5, now) for day, o, c in daily_prices],
    )
    predictions = {
        "up": [10.0, 11.0, 12.0, 13.0, 14.0],
        "near": [11.0, 13.0, 13.0, None, 19.0],
    }
    append_with_ids(
        tables.DESK_PREDICTIONS,
        [
            (name, "A", d, "test", p)
            for name in predictions
            for d, p in zip(DAYS, predictions[name])
        ],
    )
    steps = [{"forecast": 15.0, "lower_bound": 12.0, "upper_bound": 17.0}] * 3
    append_with_ids(
        tables.DESK_FORECASTS, [("A", date(2024, 3, 2), steps), ("A", DAYS[3], steps)]
    )
    minute_values = enumerate(zip(MINUTE_CLOSES, MINUTE_VOLUMES))
    bars = [
        ("A", utc(f"2024-03-07 15:0{n}"), c, c, c, c, v, now)
        for n, (c, v) in minute_values
    ]
    append_with_ids(tables.MINUTE_BARS, bars)
    append_input_file(data_dir, tables.LINEAR_MODELS, [("A", ["close"], [1.0], 3.3)])
    return str(data_dir)


def test_correlations_skip_incomplete_pairs_and_constant_columns(spark, folder):
    rows = profiling.correlation_pairs(spark, folder).collect()
    close_correlations = {row[1]: row[-1] for row in rows if row[2] == "close"}
    expected = np.corrcoef([4, 3, 1, 9], [10, 12, 11, 18])[0, 1]
    assert [close_correlations[name] for name in ("open", "high", "low")] == approx(
        [expected, 1, -1]
    )
    assert close_correlations["volume"] is None


def test_histograms_match_numpy(spark, folder):
    bins = (
        profiling.column_histograms(spark, folder)
        .where("column_name = 'close'")
        .collect()
    )
    counts, edges = np.histogram(CLOSES, "sturges")
    expected = [
        (edges[n], edges[n + 1], count) for n, count in enumerate(counts) if count
    ]
    assert sorted(row[-3:] for row in bins if row[-1]) == expected


def test_density_matches_gaussian_kde_with_scotts_bandwidth(spark, folder):
    curve = (
        profiling.column_density(spark, folder)
        .where("column_name = 'close'")
        .toPandas()
    )
    bandwidth = np.std(CLOSES, ddof=1) * len(CLOSES) ** -0.2
    kernels = np.exp(-0.5 * ((curve[["x"]].to_numpy() - CLOSES) / bandwidth) ** 2)
    assert list(curve["density"]) == approx(
        kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    )


def test_forecast_steps_align_with_bars_after_origin(spark, folder):
    steps_df = evaluation.aligned_forecast_steps(spark, folder).orderBy(
        "forecast_id", "step"
    )
    assert steps_df.select("step", "trade_date", "actual", "is_inside").collect() == [
        (1, date(2024, 3, 4), 12, True),
        (2, date(2024, 3, 5), 12, True),
        (3, date(2024, 3, 6), 11, False),
        (1, date(2024, 3, 7), 18, False),
    ]
    metrics = (
        evaluation.forecast_error_metrics(spark, folder)
        .where("forecast_id = 0")
        .first()
    )
    assert (metrics.mae, metrics.mse, metrics.mape) == approx(
        (10 / 3, 34 / 3, (50 + 400 / 11) / 3)
    )


def test_flat_prediction_matches_only_flat_price(spark, folder):
    accuracy_df = evaluation.directional_accuracy(spark, folder).select(
        "model_name", "n_steps", "n_hits"
    )
    assert sorted(accuracy_df.collect()) == [("near", 3, 3), ("up", 4, 2)]


def test_models_are_ranked_on_common_prediction_dates(spark, folder):
    ranking_df = evaluation.model_ranking(spark, folder).select(
        "model_rank", "model_name", "n", "rmse"
    )
    assert sorted(ranking_df.collect()) == [
        (1, "near", 4, 1),
        (2, "up", 4, approx(17**0.5 / 2)),
    ]


def test_dashboard_metrics_for_short_session(spark, folder):
    expected = {
        "price_change_pct": 10,
        "trend": "up",
        "gap_pct": 3,
        "gap_tier": "caution",
        "confidence": 97,
        "direction": "Upward",
        "rsi_status": "Oversold",
        "volume_change_pct": 500,
        "volume_label": "surge",
        "rmse": 3.3,
        "mae_grade": "Good",
        "mape_grade": "Fair",
        "ema_signal": "Buy",
        "momentum_pct": 10,
        "volume_trend_pct": 200,
        "sentiment_score": 0.04 + 0.3 + 0.6,
        "sentiment": "Bullish",
    }
    actual = dashboard.dashboard_refresh(spark, folder).select(*expected).first()
    assert actual.asDict() == approx(expected)


def test_backtest_evaluates_signals_against_next_close(spark, folder):
    rows = dashboard.signal_backtest(spark, folder).collect()
    assert {row[1:3]: row[3:6] for row in rows} == {
        ("ema_signal", "Sell"): (2, 0, 0),
        ("ema_signal", "Buy"): (3, 2, approx(200 / 3)),
        ("rsi_signal", "Buy"): (5, 3, 60),
        ("direction", "Upward"): (5, 3, 60),
        ("sentiment", "Bullish"): (5, 3, 60),
    }
    assert [
        row.mean_return_pct for row in rows if row.signal_value == "Sell"
    ] == approx([2])
