"""Technical indicators as window expressions. Each is null where it is undefined.

Window frames are row-based, not time-based. Spark recomputes a window expression wherever it is
repeated, so shared ones, like the previous close, are passed in as columns. Recursive averages
need multiple passes and are in ``operators.smoothing``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    reverse,
    size,
    stddev_samp,
    try_divide,
    when,
)

from barflow.functions.numbers import percent_of
from barflow.functions.series import Series

RSI_BARS = 14


def simple_return(close: Column, prev_close: Column) -> Column:
    """Return ``close / prev_close - 1``."""
    return try_divide(close, prev_close) - 1


def log_ratio(close: Column, prev_close: Column) -> Column:
    """Return ``ln(close / prev_close)``; null unless the ratio is positive."""
    return log(try_divide(close, prev_close))


def log_return(close: Column, prev_close: Column) -> Column:
    """Return ``ln(close) - ln(prev_close)``; null unless both prices are positive."""
    return when(prev_close > 0, log_ratio(close, prev_close))


def price_range() -> Column:
    """Return ``high - low``, which is negative if a malformed bar has them swapped."""
    return col("high") - col("low")


def relative_range(base_price: Column) -> Column:
    """Return the bar's range as a fraction of ``base_price``."""
    return try_divide(price_range(), base_price)


def true_range(prev_close: Column) -> Column:
    """Return the bar's range including any gap from the previous close, ignoring null terms."""
    return greatest(
        price_range(), F.abs(col("high") - prev_close), F.abs(col("low") - prev_close)
    )


def sma(series: Series, value: Column, n: int) -> Column:
    """Return the simple moving average of the last ``n`` values; null if any is missing."""
    return series.rolling(F.sum, value, n) / n


def partial_sma(series: Series, value: Column, n: int) -> Column:
    """Return the mean of the non-null values in the last ``n`` rows, allowing partial windows."""
    return avg(value).over(series.last(n))


def front_weighted_mean(values: Column) -> Column:
    """Return the mean of an array of ``m`` values weighted by ``((m - 1) / (m + 1)) ** i``.

    The first and oldest element, ``i = 0``, has the highest weight. The short-window feature
    set uses this in place of a recursive average.
    """
    m = size(values)
    decay = (m - 1) / (m + 1)
    weighted_sum = aggregate(reverse(values), lit(0.0), lambda acc, x: acc * decay + x)
    return try_divide(weighted_sum * (1 - decay), 1 - F.pow(decay, m))


def price_delta(close: Column, prev_close: Column) -> Column:
    """Return the change in the close, or 0 if either price is null."""
    return coalesce(close - prev_close, lit(0.0))


def gain(delta: Column) -> Column:
    """Return the magnitude of a price increase, otherwise 0."""
    return greatest(delta, lit(0.0))


def loss(delta: Column) -> Column:
    """Return the magnitude of a price decrease, otherwise 0."""
    return gain(delta) - delta


def _gain_percentage(series: Series, delta: Column, n: int) -> Column:
    window = series.last(n)
    return percent_of(F.sum(gain(delta)).over(window), F.sum(F.abs(delta)).over(window))


def rsi(series: Series, delta: Column, n: int = RSI_BARS) -> Column:
    """Return the unsmoothed RSI: gains as a percentage of all movement in the last ``n`` bars.

    Null before bar ``n`` and where the price did not move.
    """
    return when(series.row_no() >= n, _gain_percentage(series, delta, n))


def partial_rsi(series: Series, delta: Column, n: int = RSI_BARS) -> Column:
    """Return the RSI allowing partial windows, or 0 if the window contains no loss."""
    has_loss = F.min(delta).over(series.last(n)) < 0
    return when(has_loss, _gain_percentage(series, delta, n)).otherwise(0.0)


def rolling_std(series: Series, value: Column, n: int = 20) -> Column:
    """Return the sample standard deviation of the last ``n`` values (volatility, for returns)."""
    return series.rolling(stddev_samp, value, n)


def bollinger(middle: Column, std: Column, n_std: float = 2.0) -> dict[str, Column]:
    """Return Bollinger Bands ``n_std`` standard deviations around a moving average."""
    offset = n_std * std
    return {
        "bb_middle": middle,
        "bb_upper": middle + offset,
        "bb_lower": middle - offset,
    }


def trading_range(series: Series, n: int = 14) -> dict[str, Column]:
    """Return the ``lowest_low`` and ``highest_high`` of the last ``n`` bars."""
    return {
        "lowest_low": -series.rolling(F.max, -col("low"), n),
        "highest_high": series.rolling(F.max, col("high"), n),
    }


def stochastic_k() -> Column:
    """Return stochastic %K: the close's percentage position within ``trading_range``."""
    lowest_low = col("lowest_low")
    return percent_of(col("close") - lowest_low, col("highest_high") - lowest_low)


def stochastic_d(series: Series, k_line: Column, n: int = 3) -> Column:
    """Return stochastic %D: the simple moving average of %K."""
    return sma(series, k_line, n)


def volume_ratio() -> Column:
    """Return the ratio of volume to ``volume_sma_5``, which includes the current bar."""
    return try_divide("volume", "volume_sma_5")


def atr(series: Series, prev_close: Column, n: int = 14) -> Column:
    """Return the average true range as a simple mean over the last ``n`` bars."""
    return sma(series, true_range(prev_close), n)
