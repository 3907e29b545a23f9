"""Tests that lookback sequences stay compact on disk even though each day is repeated 60 times."""

import re
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barflow.columns import SEQUENCE_INPUTS
from barflow.plans.training_data import lookback_sequences
from barflow.session import with_default_setting
from barflow.sources.tables import DAILY_BARS
from barflow.sql_statements import load_statements
from tests.support import assert_same_rows, append_input_file, run_sql, setting, utc

CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


def test_sequences_compress_well_without_checkpointing_features(spark, tmp_path):
    rng = np.random.default_rng(0)
    closes = 100 * np.exp(rng.normal(size=9000).cumsum() / 100)
    rows = []
    for i, close in enumerate(closes):
        prices = (close, close + rng.random(), close - rng.random(), close, close)
        day = date(1990, 1, 1) + timedelta(days=i)
        rows.append(
            (i, "LONG", day, *prices, int(rng.integers(10**6)), utc("2024-01-01"))
        )
    append_input_file(tmp_path, DAILY_BARS, rows)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    output_dir = tmp_path / "sequences"
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))

    lookback_sequences(spark, str(tmp_path)).write.parquet(str(output_dir))

    n_sequences = pq.read_table(output_dir, columns=["sequence_no"]).num_rows
    uncompressed_bytes = n_sequences * 60 * len(SEQUENCE_INPUTS) * 8
    assert n_sequences == len(rows) - 60
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.parquet"))
        < uncompressed_bytes / 10
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints
    assert spark.conf.get(CODEC_CONFIG_KEY) == "snappy"


@pytest.mark.parametrize("shuffle_partitions", [4, 200])
def test_only_bars_and_scalers_are_shuffled(spark, market, capsys, shuffle_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)

    lookback_sequences(session, market).explain("formatted")

    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert not [columns for columns in exchange_inputs if " rsi#" in columns]
    assert (
        len([columns for columns in exchange_inputs if "trade_date#" not in columns])
        == 2
    )
    assert "Broadcast" not in plan


def test_sequences_exclude_duplicates_and_null_symbols_or_dates(spark, tmp_path):
    append_input_file(tmp_path, DAILY_BARS, [])
    assert lookback_sequences(spark, str(tmp_path)).isEmpty()

    rows = []
    for symbol, n_days in {"A": 63, "": 61, "SHORT": 60, None: 63}.items():
        for day in [
            None,
            *(date(2024, 1, 1) + timedelta(days=i) for i in range(n_days)),
        ]:
            close = 10.0 + len(rows) % 7 if len(rows) % 5 else None
            rows.append(
                (len(rows), symbol, day, *[close] * 5, len(rows), utc("2024-04-01"))
            )
    append_input_file(tmp_path, DAILY_BARS, rows + rows[::3])

    actual = lookback_sequences(spark, str(tmp_path)).toArrow()

    assert sorted(actual["symbol"].to_pylist()) == ["", "A", "A", "A"]
    expected = run_sql(load_statements()["lookback_sequences"], tmp_path)
    assert_same_rows(actual, expected.filter(expected["symbol"].is_valid()))


def test_default_setting_preserves_caller_config(spark):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "7"):
        cloned_session = with_default_setting(spark, CODEC_CONFIG_KEY, "zstd")
        assert cloned_session.conf.getAll == {
            **spark.conf.getAll,
            CODEC_CONFIG_KEY: "zstd",
        }
    with setting(spark, CODEC_CONFIG_KEY, "gzip"):
        assert with_default_setting(spark, CODEC_CONFIG_KEY, "zstd") is spark
