"""Tests that a larger backlog of bars increases the partition count, not the partition size."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from barflow.operators import groups
from barflow.sources.tables import LINEAR_MODELS, MINUTE_BARS
from barflow.sources.versioned import VersionedTable
from barflow.sql_statements import load_statements
from barflow.streaming.bar_log import stream_scored_bars
from tests.support import assert_same_rows, append_input_file, run_sql, setting, utc

PARTITION_ROWS = 200


def test_large_backlog_is_scored_in_bounded_partitions(spark, tmp_path, monkeypatch):
    start, bars = utc("2024-03-07 15:00"), []
    for i in range(6000):
        minute, symbol = divmod(i, 1000)
        prices = [10.0 + i % 11] * 4
        bars.append(
            (i, f"S{symbol}", start + timedelta(minutes=minute), *prices, 1, start)
        )
    append_input_file(tmp_path, MINUTE_BARS, bars)
    append_input_file(
        tmp_path, LINEAR_MODELS, [(f"S{i}", ["ema_5"], [1.0], 0.5) for i in range(1000)]
    )
    partition_sizes = []
    original_put = VersionedTable.put

    def spy_put(table: VersionedTable, df: DataFrame) -> None:
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
        partition_sizes.extend(partition_ids.to_pandas().value_counts())
        original_put(table, df)

    monkeypatch.setattr(groups, "PARTITION_ROWS", PARTITION_ROWS)
    monkeypatch.setattr(VersionedTable, "put", spy_put)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        scored_df = stream_scored_bars(spark, str(tmp_path))

    assert max(partition_sizes) <= 2 * PARTITION_ROWS
    assert_same_rows(
        scored_df, run_sql(load_statements()["stream_scored_bars"], tmp_path)
    )
