"""Build deduplicated bar series from trades and versioned bar records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    when,
)

from barflow.columns import DAILY_FIELDS, MINUTE_VALUES
from barflow.functions import clock
from barflow.functions.numbers import alias_columns
from barflow.functions.series import DAILY_SERIES, SESSION_SERIES, TRADE_SERIES, Series
from barflow.operators.groups import broadcast_if_small
from barflow.operators.versions import get_latest_records
from barflow.sources.scratch import checkpoint

BAR_SECONDS = 60


def deduplicate_daily_bars(daily_bars: DataFrame, version: str = "row_id") -> DataFrame:
    """Return the latest bar version for each symbol and date, dropping rows with a null date."""
    dated_bars = daily_bars.filter(col("trade_date").isNotNull())
    latest = get_latest_records(
        dated_bars.select("symbol", *DAILY_FIELDS, version),
        DAILY_SERIES.row_key,
        version,
    )
    return latest.drop(version)


def with_session_date(bars: DataFrame) -> DataFrame:
    """Add the trading day of each bar."""
    return bars.withColumn("session_date", clock.session_date(col("bar_time")))


def deduplicate_session_bars(
    minute_bars: DataFrame, version: str = "update_id"
) -> DataFrame:
    """Return the latest version of each one-minute bar, with its trading day."""
    versions = minute_bars.select("symbol", "bar_time", version, *MINUTE_VALUES)
    latest = get_latest_records(versions, ("symbol", "bar_time"), version)
    return with_session_date(latest).select(*SESSION_SERIES.row_key, *MINUTE_VALUES)


def get_latest_session_versions(minute_bars: DataFrame) -> DataFrame:
    """Return all bar versions from each symbol's latest session; suited to long histories.

    Finding the latest dates scans only two columns. If the result is small enough to broadcast,
    older rows are then filtered out as they are read, before any shuffle.
    """
    latest_times = minute_bars.groupBy("symbol").agg(
        F.max("bar_time").alias("bar_time")
    )
    latest_sessions = broadcast_if_small(
        checkpoint(with_session_date(latest_times).drop("bar_time"))
    )
    return with_session_date(minute_bars).join(
        latest_sessions, list(SESSION_SERIES.keys), "left_semi"
    )


def filter_latest_session(bars: DataFrame) -> DataFrame:
    """Keep each symbol's latest session in a single pass; suited to a few days of bars."""
    session_rank = rank().over(
        Window.partitionBy("symbol").orderBy(desc("session_date"))
    )
    return (
        bars.withColumn("_recency", session_rank)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def get_first_and_latest_bars(
    bars: DataFrame, series: Series, n_first: int = 5
) -> DataFrame:
    """Return the first ``n_first`` bars and the latest bar of each series, with row numbers."""
    numbered = bars.withColumns({"row_no": series.row_no(), "n_rows": series.length()})
    flagged = numbered.withColumn("is_latest", col("row_no") == col("n_rows"))
    return flagged.filter((col("row_no") <= n_first) | col("is_latest"))


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price."""
    return trades.filter(col("price") > 0)


def trade_bar_aggregates() -> list[Column]:
    """Return the OHLCV and trade count aggregates, which expect deduplicated trades."""
    trade_order = struct(*TRADE_SERIES.order)
    return alias_columns(
        {
            "open": min_by("price", trade_order),
            "high": F.max("price"),
            "low": F.min("price"),
            "close": max_by("price", trade_order),
            "volume": coalesce(F.sum("shares"), lit(0)),
            "n_trades": count("*"),
        }
    )


def trades_to_bars(trades: DataFrame, interval_seconds: int = BAR_SECONDS) -> DataFrame:
    """Aggregate deduplicated trades with a positive price into one bar per symbol and interval."""
    distinct_trades = (
        filter_priced_trades(trades)
        .select(*TRADE_SERIES.row_key, "price", "shares")
        .distinct()
    )
    bar_time = clock.interval_start(col("traded_at"), interval_seconds).alias(
        "bar_time"
    )
    return distinct_trades.groupBy("symbol", bar_time).agg(*trade_bar_aggregates())


def roll_up_sessions(bars: DataFrame) -> DataFrame:
    """Aggregate minute bars into one daily bar per session, ignoring null values."""

    def time_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("bar_time"))

    return bars.groupBy("symbol", col("session_date").alias("trade_date")).agg(
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        lit(None).cast("double").alias("adj_close"),
        F.sum("volume").alias("volume"),
    )
