"""Cleaned views of the input tables, shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.bars import (
    deduplicate_daily_bars,
    get_latest_session_versions,
    deduplicate_session_bars,
)
from barflow.operators.features import daily_features
from barflow.sources.tables import DAILY_BARS, MINUTE_BARS


def read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of the daily bar for each symbol and date."""
    return deduplicate_daily_bars(DAILY_BARS.read(spark, data_dir))


def read_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feature table, computed on the fly."""
    return daily_features(read_daily_series(spark, data_dir))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each one-minute bar, with its trading day."""
    return deduplicate_session_bars(MINUTE_BARS.read(spark, data_dir))


def read_latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated one-minute bars of each symbol's latest trading day."""
    return deduplicate_session_bars(
        get_latest_session_versions(MINUTE_BARS.read(spark, data_dir))
    )
