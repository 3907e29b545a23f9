"""Exponential moving averages (EMA) and MACD, computed in the JVM with window sums.

An EMA of span ``n`` is seeded with the first non-null value and uses the smoothing factor
``2 / (n + 1)``. Window functions cannot express recursion, but the recurrence has a closed form.
With the decay factor ``r = (n - 1) / (n + 1)`` and the first differences
``d[j] = x[j] - x[j - 1]``, the EMA lags the value by

    x[i] - ema[i] = sum over j <= i of d[j] * r ** (i - j + 1)

which is ``r ** (i + 1)`` times a running sum of ``d[j] / r ** j``. Those powers would overflow on
a long series, so the sum is computed in blocks, each carrying over the final value of the previous
block. Blocks are long enough that older weights have decayed below 1e-30, far below double
precision. Using differences also keeps the EMA of a constant series exactly constant.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, last, lit, when

from barflow.functions.series import Series

MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
MACD_SPANS = (MACD_FAST, MACD_SLOW, MACD_SIGNAL)

_NEGLIGIBLE_WEIGHT = 1e-30


def decay_factor(span: int) -> float:
    """Return the EMA decay factor (``1 - alpha``) for ``span``."""
    if span < 2:
        raise ValueError(
            f"An exponential average needs a span of at least 2, not {span}"
        )
    return (span - 1) / (span + 1)


def ema_lookback_rows(span: int) -> int:
    """Return the number of non-null values after which older data has negligible EMA weight.

    The result is rounded up to 128, 1024, 8192, ..., so that similar spans share a block size.
    A growth factor of eight still keeps the powers within a block below 1e240.
    """
    min_rows = math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay_factor(span))
    return 2 * 8 ** math.ceil(math.log(min_rows / 2, 8))


def with_ema(
    df: DataFrame, series: Series, value_col: str, spans: Sequence[int]
) -> DataFrame:
    """Add an ``ema_<span>`` column with the EMA of ``value_col`` for each span.

    The EMA is null until the first non-null value. Later nulls leave it unchanged.
    """
    previous_value = last(value_col, ignorenulls=True).over(series.before())
    result = df.withColumns(
        {
            "_level": series.last_known(value_col),
            "_move": coalesce(col(value_col) - previous_value, lit(0.0)),
            "_seen": count(value_col).over(series.so_far()),
        }
    )
    for block_size in sorted({ema_lookback_rows(span) for span in spans}):
        block_spans = [span for span in spans if ema_lookback_rows(span) == block_size]
        result = _with_block_averages(result, series, block_spans, block_size)
    return result.drop("_level", "_move", "_seen")


def _with_block_averages(
    df: DataFrame, series: Series, spans: Sequence[int], block_size: int
) -> DataFrame:
    offset = col("_seen") % block_size
    block = col("_block")
    block_window = series.split_by("_block").so_far()
    weights, sums, carryovers, emas = {}, {}, {}, {}
    for span in spans:
        weight, block_sum, carryover = (
            col(f"_{part}_{span}") for part in ("weight", "own", "handover")
        )
        weights[f"_weight_{span}"] = F.pow(lit(decay_factor(span)), offset)
        sums[f"_own_{span}"] = (
            decay_factor(span)
            * weight
            * F.sum(col("_move") / weight).over(block_window)
        )
        final_sum = when(offset == block_size - 1, block_sum)
        # Skip the last offset of a block: the lookup would return the block's own final sum, and
        # the carryover is negligible by then anyway.
        carryovers[f"_handover_{span}"] = when(
            offset < block_size - 1, series.last_known(final_sum)
        )
        decayed_carryover = coalesce(decay_factor(span) * weight * carryover, lit(0.0))
        emas[f"ema_{span}"] = col("_level") - (block_sum + decayed_carryover)
    return (
        df.withColumns({"_block": floor(col("_seen") / block_size), **weights})
        .withColumns(sums)
        .withColumns(carryovers)
        .withColumns(emas)
        .drop(block, *weights, *sums, *carryovers)
    )


def macd(
    fast: int = MACD_FAST, slow: int = MACD_SLOW, signal: int = MACD_SIGNAL
) -> dict[str, Column]:
    """Build ``macd`` and ``macd_signal`` from three ``ema_<span>`` columns added by ``with_ema``.

    The signal line is an EMA of EMAs. Partial fraction decomposition reduces it to a fixed linear
    combination of price EMAs, so no second recursive pass is needed.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the fast and the slow span")

    def build_signal_term(span: int) -> Column:
        coeff = (
            (1 - decay_factor(signal))
            * decay_factor(span)
            / (decay_factor(span) - decay_factor(signal))
        )
        return coeff * (col(f"ema_{span}") - col(f"ema_{signal}"))

    return {
        "macd": col(f"ema_{fast}") - col(f"ema_{slow}"),
        "macd_signal": build_signal_term(fast) - build_signal_term(slow),
    }
