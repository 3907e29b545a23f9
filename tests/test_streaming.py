"""Tests that streaming output matches the reference SQL regardless of batching or restarts."""

import threading
import time
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.cli import jobs
from barflow.sources.files import Location
from barflow.sources.tables import (
    DAILY_BARS,
    FEED_POLLS,
    LINEAR_MODELS,
    MINUTE_BARS,
    TRADES,
)
from barflow.sources.versioned import VersionedTable
from barflow.sql_statements import load_statements
from barflow.streaming import forecasts, polled_dashboard, trade_bars, upkeep
from barflow.streaming.pace import Pace
from tests.support import assert_same_rows, append_input_file, run_concurrently, utc

# Each job's source table and the column its input must be ordered by (None if order is irrelevant).
FEEDS = {
    "stream_poll_ingest": (FEED_POLLS, None),
    "stream_daily_features": (DAILY_BARS, None),
    "live_forecast_stream": (MINUTE_BARS, None),
    "windowed_forecast_stream": (MINUTE_BARS, None),
    "stream_session_snapshots": (MINUTE_BARS, None),
    "stream_chart_series": (MINUTE_BARS, None),
    "stream_polls_to_dashboard": (FEED_POLLS, None),
    "stream_live_features": (MINUTE_BARS, "update_id"),
    "stream_scored_bars": (MINUTE_BARS, "update_id"),
    "stream_trade_bars": (TRADES, "reported_at"),
    "stream_trades_to_signals": (TRADES, "reported_at"),
}

CLOSE_TRACKING_MODELS = [("A", ["close"], [1.0], 1.0), ("B", ["ema_5"], [1.0], 0.0)]


def make_minute_bar(
    update_id: int,
    symbol: str,
    bar_time: str,
    close: float,
    fetched_at: str = "2024-03-09",
) -> tuple:
    return (
        update_id,
        symbol,
        utc(bar_time),
        close,
        close,
        close,
        close,
        1,
        utc(fetched_at),
    )


def make_trade(trade_id: int, traded_at: str, reported_at: str, price: float) -> tuple:
    """Build a trade with a power-of-two size, so a bar's volume identifies the trades in it."""
    timestamps = (utc(f"2024-03-07 {traded_at}"), utc(f"2024-03-07 {reported_at}"))
    return (trade_id, "A", timestamps[0], price, 2**trade_id, timestamps[1])


def split_into_three_batches(table: pa.Table, order_col: str | None) -> list[pa.Table]:
    """Split into three batches so the edge-case rows ending an ordered feed also span batches."""
    shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
    table = shuffled.sort_by(order_col) if order_col else shuffled
    first_split = len(table) // 3
    second_split = max(len(table) - 50, 2 * len(table) // 3)
    return [table[:first_split], table[first_split:second_split], table[second_split:]]


def read_versioned_table(spark, table_dir: Path):
    return VersionedTable.open(Location(spark, table_dir)).read()


@pytest.fixture(scope="module")
def resumed_results(request, spark, market, tmp_path_factory):
    """Return each job's output after running on a third of its feed and resuming for two batches."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_and_resume(name: str):
        job, (feed, order_col) = jobs()[name], FEEDS[name]
        data_dir = str(base_dir / name / "in")
        output_dir = str(base_dir / name / "out")
        first_batch, *later_batches = split_into_three_batches(
            pq.read_table(f"{market}/{feed.file_name}"), order_col
        )
        append_input_file(
            data_dir,
            LINEAR_MODELS,
            pq.read_table(f"{market}/{LINEAR_MODELS.file_name}"),
        )
        append_input_file(data_dir, feed, first_batch)
        job(
            spark,
            data_dir,
            output_dir,
            **({"tape_goes_on": True} if feed is TRADES else {}),
        )
        for batch in later_batches:
            append_input_file(data_dir, feed, batch)
        return job(spark, data_dir, output_dir, Pace(files_per_batch=1))

    return run_concurrently(request, run_and_resume)


@pytest.mark.parametrize(
    "name",
    [
        "live_forecast_stream",
        "windowed_forecast_stream",
        "stream_scored_bars",
        "stream_chart_series",
        "stream_polls_to_dashboard",
        "dashboard_refresh",
        "signal_backtest",
    ],
)
def test_scoring_fails_fast_without_model_table(spark, tmp_path, name):
    append_input_file(
        tmp_path, MINUTE_BARS, [make_minute_bar(1, "A", "2024-03-07 15:00", 1.0)]
    )
    with pytest.raises(FileNotFoundError, match="linear_models is absent"):
        jobs()[name](spark, str(tmp_path))


def test_each_trade_is_aggregated_once_or_quarantined_with_reason(spark, tmp_path):
    def process_trades(*trades: tuple, expect_more_trades: bool = True) -> list[tuple]:
        append_input_file(tmp_path, TRADES, trades)
        bars_df = trade_bars.stream_trade_bars(
            spark, str(tmp_path), output_dir, Pace(), expect_more_trades
        )
        return bars_df.orderBy("bar_time").select("close", "volume").collect()

    output_dir = tmp_path / "out"
    future_dated = make_trade(2, "20:00:00", "15:00:20", 9.0)
    at_cutoff = make_trade(3, "15:00:30", "15:11:00", 2.0)
    past_cutoff = make_trade(4, "15:00:40", "15:20:00", 3.0)
    out_of_order = make_trade(5, "15:00:50", "15:00:51", 4.0), make_trade(
        6, "14:00:00", "14:00:01", 5.0
    )

    assert (
        process_trades(
            make_trade(1, "15:00:10", "15:00:11", 1.0), future_dated, at_cutoff
        )
        == []
    )
    assert process_trades(at_cutoff, past_cutoff, past_cutoff) == [(2.0, 2**1 + 2**3)]
    final_bars = process_trades(
        *out_of_order, at_cutoff, past_cutoff, expect_more_trades=False
    )
    assert final_bars == [(5.0, 2**6), (2.0, 2**1 + 2**3), (9.0, 2**2)]
    late_trades_df = read_versioned_table(spark, output_dir / "late_trades").select(
        "trade_id", "reason"
    )
    assert sorted(late_trades_df.collect()) == [
        (4, "reported_late"),
        (5, "bar_already_emitted"),
    ]


def test_live_job_refreshes_until_stop_is_requested(spark, tmp_path):
    output_dir = tmp_path / "out"
    trigger = Pace(live=True, refresh_seconds=1)

    def await_refresh(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(output_dir.glob(f"reports/refreshes/{batch_id}-*")):
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    append_input_file(tmp_path, LINEAR_MODELS, CLOSE_TRACKING_MODELS)
    append_input_file(
        tmp_path, MINUTE_BARS, [make_minute_bar(1, "A", "2024-03-07 15:00", 1.0)]
    )
    job_args = (spark, str(tmp_path), str(output_dir), trigger)
    job_thread = threading.Thread(
        target=forecasts.windowed_forecast_stream, args=job_args
    )
    job_thread.start()
    try:
        await_refresh(0)
        next_day_bars = [
            make_minute_bar(i, symbol, "2024-03-08 15:00", 2.0)
            for i, symbol in enumerate("AC", 2)
        ]
        append_input_file(tmp_path, MINUTE_BARS, next_day_bars)
        await_refresh(1)
    finally:
        (output_dir / "STOP").touch()
        job_thread.join(60)

    assert not job_thread.is_alive() and not spark.streams.active
    assert [
        row.predicted_price
        for row in read_versioned_table(spark, output_dir / "newest").collect()
    ] == [3.0]
    refresh_log = (
        spark.read.json(str(output_dir / "reports/refreshes"))
        .orderBy("batch_id")
        .collect()
    )
    assert [(entry.rows_fetched, entry.rows_scored) for entry in refresh_log] == [
        (1, 1),
        (2, 1),
    ]
    unscorable = spark.read.parquet(
        str(output_dir / "reports/unscorable_symbols")
    ).collect()
    assert [tuple(row) for row in unscorable] == [("C", "missing", 1)]


def test_late_bar_updates_prediction_without_replacing_latest_bar(spark, tmp_path):
    append_input_file(tmp_path, LINEAR_MODELS, CLOSE_TRACKING_MODELS)
    append_input_file(
        tmp_path, MINUTE_BARS, [make_minute_bar(1, "B", "2024-03-08 15:01", 12.0)]
    )
    append_input_file(
        tmp_path, MINUTE_BARS, [make_minute_bar(2, "B", "2024-03-08 15:00", 9.0)]
    )
    append_input_file(
        tmp_path, MINUTE_BARS, [make_minute_bar(3, "B", "2024-03-07 15:05", 50.0)]
    )

    latest_df = forecasts.live_forecast_stream(
        spark, str(tmp_path), pace=Pace(files_per_batch=1)
    )

    (forecast,) = latest_df.collect()
    assert (forecast.close, forecast.predicted_price) == (12.0, pytest.approx(10))


def test_unusable_polls_are_reported_and_not_ingested(spark, tmp_path):
    append_input_file(tmp_path, FEED_POLLS, [(1, "A", utc("2024-03-07"), None)])
    assert upkeep.stream_poll_ingest(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    report_df = spark.read.parquet(str(tmp_path / "out/reports/unusable_polls"))
    assert report_df.first().status == "failed"


def test_job_fails_to_start_when_stop_file_exists(spark, tmp_path):
    append_input_file(tmp_path, FEED_POLLS, [])
    (tmp_path / "STOP").touch()
    with pytest.raises(FileExistsError, match="Remove .*STOP"):
        upkeep.stream_poll_ingest(spark, str(tmp_path), str(tmp_path))


def test_failed_poll_nulls_symbol_metrics_and_stale_poll_is_ignored(spark, tmp_path):
    payload = "Date,Open,High,Low,Close,Volume\n2024-03-07 10:00:00,1,1,1,25,2.5"
    now = utc("2024-03-08")
    append_input_file(tmp_path, LINEAR_MODELS, CLOSE_TRACKING_MODELS)
    append_input_file(
        tmp_path,
        FEED_POLLS,
        [(n, symbol, now, payload) for n, symbol in enumerate("ABC", 2)],
    )
    append_input_file(tmp_path, FEED_POLLS, [(1, "A", now, None), (5, "B", now, None)])

    job = polled_dashboard.stream_polls_to_dashboard
    trigger = Pace(files_per_batch=1)
    dashboard_df = job(spark, str(tmp_path), pace=trigger).orderBy("symbol")

    assert dashboard_df.select(
        "status", "last_volume", "mae_note", "mape_note"
    ).collect() == [
        ("ok", 2.5, "High accuracy", "Acceptable accuracy"),
        ("failed", None, None, None),
        ("no_model", None, None, None),
    ]


@pytest.mark.parametrize("name", ["stream_live_features", "stream_scored_bars"])
def test_idle_session_state_does_not_expire(spark, tmp_path, name):
    march, april = "2024-03-07", "2024-04-20"
    batches = [
        [
            (1, "A", f"{march} 15:00", 10.0, march),
            (2, "A", f"{march} 15:01", 12.0, march),
        ],
        [(3, "B", f"{april} 15:00", 1.0, april)],
        [(4, "B", f"{april} 15:01", 1.0, april)],
        [
            (5, "A", f"{march} 15:00", 99.0, april),
            (6, "A", f"{march} 15:02", 11.0, april),
            (7, "C", f"{march} 15:00", 5.0, march),
        ],
    ]
    append_input_file(
        tmp_path, LINEAR_MODELS, [(symbol, ["ema_5"], [1.0], 0.0) for symbol in "ABC"]
    )
    for run_batches in (batches[:3], batches[3:]):
        for batch in run_batches:
            append_input_file(
                tmp_path, MINUTE_BARS, [make_minute_bar(*row) for row in batch]
            )
        result_df = jobs()[name](
            spark, str(tmp_path), str(tmp_path / "out"), Pace(files_per_batch=1)
        )

    ema_df = result_df.withColumnRenamed("predicted_price", "ema_5").orderBy(
        "symbol", "bar_time"
    )
    assert [row.ema_5 for row in ema_df.collect()] == pytest.approx(
        [10, 32 / 3, 97 / 9, 1, 1, 5]
    )
    assert_same_rows(result_df, jobs()[name](spark, str(tmp_path)))


def get_symbols_written_for_change(
    spark, base_dir: Path, name: str, feed, initial_rows: list, change: tuple
) -> dict:
    """Return, per table, the symbol of each row written for one change after an initial load."""
    for rows in (initial_rows, [change]):
        existing_files = set(base_dir.glob("out/*/data/**/*.parquet"))
        append_input_file(base_dir, feed, rows)
        jobs()[name](spark, str(base_dir), str(base_dir / "out"))
    symbols_by_table = {}
    for file in set(base_dir.glob("out/*/data/**/*.parquet")) - existing_files:
        symbols = pq.read_table(file)["symbol"].to_pylist()
        symbols_by_table.setdefault(file.relative_to(base_dir).parts[1], []).extend(
            symbols
        )
    return symbols_by_table


def test_late_bar_does_not_rewrite_other_bars_or_symbols(spark, tmp_path):
    append_input_file(tmp_path, LINEAR_MODELS, CLOSE_TRACKING_MODELS)
    bars = [
        make_minute_bar(n, "AB"[n % 2], f"2024-03-07 15:{n:02d}", 1.0)
        for n in range(1, 9)
    ]
    late_bar = make_minute_bar(9, "A", "2024-03-07 15:00", 2.0)
    actual = get_symbols_written_for_change(
        spark, tmp_path, "stream_chart_series", MINUTE_BARS, bars, late_bar
    )
    assert actual == {"bars": ["A"], "charts": ["A"] * 5}


def test_daily_bar_correction_rewrites_only_dependent_features(spark, tmp_path):
    def make_daily_bar(row_id: int, symbol: str, day: int) -> tuple:
        return (
            row_id,
            symbol,
            date(2024, 3, day),
            *[1.0 + row_id] * 5,
            1,
            utc("2024-03-10"),
        )

    bars = [make_daily_bar(n, "AB"[n % 2], 1 + n // 2) for n in range(14)]
    correction = make_daily_bar(14, "A", 5)
    actual = get_symbols_written_for_change(
        spark, tmp_path, "stream_daily_features", DAILY_BARS, bars, correction
    )
    assert actual == {"bars": ["A"], "features": ["A"] * 3}
