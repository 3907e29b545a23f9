"""Tests that skewed groups are split across tasks without changing the results."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barflow.cli import jobs
from barflow.functions.series import Series
from barflow.operators import groups as groups_module
from barflow.operators.groups import TASK_ROWS_CONF_KEY, Groups
from barflow.operators.long_series import split_skewed_series
from barflow.plans.evaluation import residual_stats_approx
from barflow.plans.indicators import tick_indicators
from barflow.plans.profiling import trade_outliers_approx
from barflow.sources.files import Location
from barflow.sources.price_files import read_folder
from barflow.sources.tables import TRADES
from barflow.sql_statements import load_statements
from tests.support import append_input_file, run_sql, run_concurrently, setting, utc

TASK_ROWS = 16


@pytest.fixture(scope="module", autouse=True)
def tiny_tasks(spark):
    """Lower the rows-per-task limit so that even small groups are treated as skewed."""
    with setting(spark, TASK_ROWS_CONF_KEY, str(TASK_ROWS)):
        yield


@pytest.fixture(scope="module")
def heavy_results(request, spark, market):
    return run_concurrently(request, lambda name: jobs()[name](spark, market))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_chunks_are_contiguous_and_within_task_row_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(groups_module, "BROADCAST_KEYS", broadcast_keys)
    key = when(col("id") < 200, "hot").when(col("id") < 240, "warm").otherwise("cold")
    df = spark.range(245).select(key.alias("key"), (-col("id")).alias("place"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        chunks = split_skewed_series(
            df, Series(("key",), ("place",)), Groups.measure(df, ["key"])
        )
    actual = chunks.rows.withColumn("row_no", chunks.row_no()).toPandas()

    assert len(actual) == 245
    assert actual.groupby(["key", "_piece"]).size().max() == TASK_ROWS
    assert (actual["row_no"] == actual.groupby("key")["place"].rank()).all()


def test_salting_splits_only_skewed_groups(spark):
    df = spark.range(330).withColumn("key", col("id") < 320)
    salted_df = Groups.measure(df, ["key"]).with_share(df)
    bucket_sizes = salted_df.groupBy("key", "_share").count().toPandas()
    assert bucket_sizes.groupby("key").size().to_dict() == {False: 1, True: 20}
    assert bucket_sizes["count"].max() <= 2 * TASK_ROWS


def test_moving_averages_carry_across_chunks_with_identical_timestamps(spark, tmp_path):
    prices = pd.Series(
        100 * np.exp(np.random.default_rng(1).normal(size=3300).cumsum() / 50)
    )
    prices[1023] *= 1000
    now = utc("2024-03-07 15:00")
    append_input_file(
        tmp_path,
        TRADES,
        [(i, "HOT", now, price, 1, now) for i, price in prices.items()],
    )

    actual = tick_indicators(spark, str(tmp_path)).toPandas().sort_values("trade_id")

    def ema(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, adjust=False).mean()

    macd = ema(prices, 12) - ema(prices, 26)
    expected = [
        prices.rolling(20).mean(),
        ema(prices, 5),
        ema(prices, 20),
        macd,
        ema(macd, 9),
    ]
    assert list(actual["trade_no"]) == list(range(1, 3301))
    np.testing.assert_allclose(actual.iloc[:, 3:].T, expected, rtol=1e-11, atol=1e-10)


def assert_near_rank(values: np.ndarray, quantile: float, probability: float) -> None:
    ranks = np.flatnonzero(np.sort(values) == quantile) + 1
    assert np.abs(ranks - probability * len(values)).min() <= len(values) / 10_000 + 1


def test_approx_residual_stats_include_all_aligned_predictions(spark, market):
    errors_by_model = (
        run_sql(load_statements()["aligned_predictions"], market)
        .to_pandas()
        .groupby("model_name")
    )
    summary = residual_stats_approx(spark, market).collect()

    assert {
        row.model_name: row.n for row in summary
    } == errors_by_model.size().to_dict()
    for row in summary:
        assert_near_rank(
            errors_by_model.get_group(row.model_name)["residual"], row.error_median, 0.5
        )


def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, market):
    trades_by_symbol = (
        run_sql("SELECT DISTINCT * FROM trades", market).to_pandas().groupby("symbol")
    )
    report = trade_outliers_approx(spark, market).collect()

    assert len(report) == 2 * trades_by_symbol.ngroups
    for row in report:
        column = trades_by_symbol.get_group(row.symbol)[row.column_name]
        values = np.sort(column.dropna())
        assert (row.n_rows, row.n) == (len(column), len(values))
        assert_near_rank(values, row.q1, 0.25)
        assert_near_rank(values, row.q3, 0.75)
        assert row.lower_bound == row.q1 - 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
        )


@pytest.mark.parametrize("n_files", [3, 3 * TASK_ROWS])
def test_file_ids_follow_modification_time_order(spark, tmp_path, n_files):
    for age in range(n_files):
        file = tmp_path / f"S{age}.csv"
        file.write_text(str(age))
        os.utime(file, (0, 1_000_000 - age))
    files = read_folder(Location(spark, str(tmp_path))).collect()
    age_id_pairs = sorted((int(file.content), file.file_id) for file in files)
    assert age_id_pairs == [(age, n_files - age) for age in range(n_files)]
