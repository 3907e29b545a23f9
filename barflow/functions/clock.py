"""Exchange date and time helpers, independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

EXCHANGE_ZONE = "America/New_York"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def session_date(timestamp: Column, timezone: str = EXCHANGE_ZONE) -> Column:
    """Return the trading day of a timestamp: its date in the exchange time zone."""
    return utc_date(from_utc_timestamp(timestamp, timezone))


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its interval of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def plus_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
