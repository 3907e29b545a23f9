"""Normalize third-party bar DataFrames to this library's schema."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index, trim

from barflow.columns import DAILY_VALUES, MINUTE_VALUES
from barflow.functions import parsing
from barflow.functions.clock import EXCHANGE_ZONE
from barflow.functions.numbers import nan_to_null
from barflow.sources.quote_feed import TIME_HEADERS
from barflow.sources.tables import require_columns


def normalize_columns(df: DataFrame, time_column: str) -> DataFrame:
    """Convert column names to snake case and rename ``Datetime`` (else ``Date``) to ``time_column``."""
    names = [re.sub(r"\W+", "_", name.strip()).lower() for name in df.columns]
    source_column = next(
        (name for name in (time_column, *TIME_HEADERS) if name in names), None
    )
    return df.toDF(*(time_column if name == source_column else name for name in names))


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. NaN and strings that are not plain numbers become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parsing.parse_number(trim(name))
                if dtypes[name] == "string"
                else nan_to_null(col(name).cast("double"))
            )
            for name in columns
        }
    )


def localize_time(df: DataFrame, column: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Convert ``column`` to a timestamp, treating timezone-naive values as local time in ``zone``."""
    dtype = dict(df.dtypes)[column]
    if dtype == "timestamp":
        return df
    if dtype == "string":
        return df.withColumn(column, parsing.parse_instant(trim(column), zone))
    local_time = col(column).cast("timestamp_ntz").cast("string")
    return df.withColumn(column, concat(local_time, lit(f" {zone}")).cast("timestamp"))


def as_daily_bars(df: DataFrame) -> DataFrame:
    """Return only ``symbol``, ``trade_date``, the five prices and volume as typed columns."""
    columns = ("symbol", "trade_date", *DAILY_VALUES)
    renamed = normalize_columns(df, "trade_date")
    require_columns(renamed.columns, columns, "The table of daily bars")
    date_str = substring_index(trim(col("trade_date").cast("string")), " ", 1)
    parsed = renamed.select(*columns).withColumn(
        "trade_date", parsing.parse_date(date_str)
    )
    return cast_numeric(parsed, DAILY_VALUES)


def as_minute_bars(df: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Return only ``symbol``, ``bar_time``, the four prices and volume as typed columns."""
    columns = ("symbol", "bar_time", *MINUTE_VALUES)
    renamed = normalize_columns(df, "bar_time")
    require_columns(renamed.columns, columns, "The table of minute bars")
    return cast_numeric(
        localize_time(renamed.select(*columns), "bar_time", zone), MINUTE_VALUES
    )
