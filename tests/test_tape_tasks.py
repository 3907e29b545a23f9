"""Tests that a larger trades table increases the number of tasks rather than their size."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from barflow.operators import groups
from barflow.plans import indicators
from barflow.sources.tables import TRADES
from barflow.sql_statements import load_statements
from tests.support import assert_same_rows, append_input_file, run_sql, setting, utc

PARTITION_ROWS = 400


@pytest.fixture
def tape(tmp_path, monkeypatch) -> str:
    """Lower the partition size and write trades skewed to one symbol, with nulls and duplicates."""
    monkeypatch.setattr(groups, "PARTITION_ROWS", PARTITION_ROWS)
    start, rows = utc("2024-03-07 15:00"), []
    for i in range(12_000):
        symbol = "BUSY" if i < 300 else f"S{i % 1000}"
        price = 10.0 + i % 11 if i % 7 else None
        rows.append((i, symbol, start + timedelta(seconds=i), price, 1, start))
    append_input_file(tmp_path, TRADES, rows + rows[::5])
    return str(tmp_path)


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts().max()


def test_tick_indicators_keep_partition_size_bounded_on_large_input(spark, tape):
    with setting(spark, groups.TASK_ROWS_CONF_KEY, "50"):
        result_df = indicators.tick_indicators(spark, tape)

    assert max_rows_per_task(result_df) <= 2 * PARTITION_ROWS
    assert_same_rows(result_df, run_sql(load_statements()["tick_indicators"], tape))
