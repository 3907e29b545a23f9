"""Tests for normalizing vendor DataFrames to this library's column names, types and time zone."""

from datetime import date
from math import nan

import pytest

from barflow.operators.vendor_frames import as_daily_bars, as_minute_bars, localize_time
from tests.support import utc


def test_daily_bar_column_names_and_string_values_are_normalized(spark):
    schema = (
        "Symbol string, ` Date` string, OPEN string, High double, Low int, Close string, "
        "`Adj Close` string, Volume long, Dividends double"
    )
    row = ("A", "2023-03-01 00:00:00-05:00", " 1e1", nan, 3, "12.5d", "4", 5, 0.0)
    df = spark.createDataFrame([row], schema)

    assert tuple(as_daily_bars(df).first()) == (
        "A",
        date(2023, 3, 1),
        10,
        None,
        3,
        None,
        4,
        5,
    )
    with pytest.raises(ValueError, match="lacks the columns volume"):
        as_daily_bars(df.drop("Volume"))


def test_datetime_is_preferred_to_date(spark):
    df = spark.sql(
        "SELECT 'A' AS symbol, '2024-03-07' AS Date, '2024-03-07 09:30:00' AS Datetime, "
        "1 AS Open, 1 AS High, 1 AS Low, 1 AS Close, 1 AS Volume"
    )
    assert as_minute_bars(df).toArrow()["bar_time"].to_pylist() == [
        utc("2024-03-07 14:30")
    ]


@pytest.mark.parametrize(
    ("value", "instant"),
    [
        ("TIMESTAMP_NTZ '2024-03-11 09:30:00'", "2024-03-11 13:30"),
        ("TIMESTAMP_NTZ '2024-03-10 02:30:00'", "2024-03-10 07:30"),
        ("TIMESTAMP_NTZ '2024-11-03 01:30:00'", "2024-11-03 05:30"),
        ("TIMESTAMP '2024-03-11 09:30:00Z'", "2024-03-11 09:30"),
    ],
)
def test_only_naive_timestamps_are_localized_to_exchange_time_zone(
    spark, value, instant
):
    localized_df = localize_time(spark.sql(f"SELECT {value} AS time"), "time")
    assert localized_df.toArrow()["time"].to_pylist() == [utc(instant)]
