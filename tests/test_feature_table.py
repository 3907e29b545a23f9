"""Tests that the daily feature table is written without redundant scans of the input."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.streaming import StreamingQuery
from barflow.sources.tables import DAILY_BARS
from barflow.sql_statements import load_statements
from barflow.streaming.upkeep import stream_daily_features
from tests.support import append_input_file, utc


def make_bar(
    row_id: int, symbol: str | None, day: int | None, close: float | None
) -> tuple:
    return (
        row_id,
        symbol,
        day and date(2024, 1, day),
        *[close] * 5,
        100,
        utc("2024-02-01"),
    )


# Synthetic data: a duplicate, a correction, missing prices, and rows with a null date or symbol.
EDGE_CASE_BARS = [
    make_bar(1, "A", 1, 10.0),
    make_bar(1, "A", 1, 10.0),
    make_bar(2, "A", 2, 11.0),
    make_bar(3, "A", 2, nan),
    make_bar(4, "A", 3, 12.0),
    make_bar(5, "A", None, 13.0),
    make_bar(6, "", 1, None),
    make_bar(7, None, 1, inf),
]


def test_batch_is_scanned_once_for_write_and_once_for_change_detection(
    spark, tmp_path, monkeypatch
):
    append_input_file(tmp_path, DAILY_BARS, EDGE_CASE_BARS)
    input_row_counts = []
    original_stop = StreamingQuery.stop

    def record_progress_and_stop(query: StreamingQuery) -> None:
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    stream_daily_features(spark, str(tmp_path))

    assert sum(input_row_counts) == 2 * len(EDGE_CASE_BARS)
