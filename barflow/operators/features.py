"""The three technical indicator feature sets used for model training and scoring.

They share column names but some definitions differ, so score a model with the same feature set it
was trained on:

=================  ===================  ===================  ==============================
.                  daily                live                 windowed
=================  ===================  ===================  ==============================
missing inputs     forward-filled       not filled           not filled
price_range_pct    relative to close    relative to open     relative to open
sma, rsi           need a full window   need a full window   from the first bar
ema                recursive            recursive            finite, oldest weighted most
rsi without loss   100                  100                  0
undefined          0                    0                    null
=================  ===================  ===================  ==============================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, when

from barflow.columns import (
    DAILY_INDICATORS,
    DAILY_VALUES,
    INTRADAY_INDICATORS,
    MINUTE_VALUES,
)
from barflow.functions import indicators
from barflow.functions.series import DAILY_SERIES, SESSION_SERIES, Series
from barflow.operators.smoothing import MACD_SPANS, macd, with_ema

# Fast and slow moving average periods, in bars.
AVERAGE_SPANS = (5, 20)

INTRADAY_NUMERIC_COLUMNS = (*MINUTE_VALUES, *INTRADAY_INDICATORS)


def with_previous_close(bars: DataFrame, series: Series) -> DataFrame:
    """Add ``previous_close`` and ``move``, the close-to-close change (0 if unknown)."""
    lagged = bars.withColumn("previous_close", series.previous("close"))
    return lagged.withColumn(
        "move", indicators.price_delta(col("close"), col("previous_close"))
    )


def moving_averages(series: Series, column: str, prefix: str) -> dict[str, Column]:
    """Return a column's fast and slow SMAs, named ``<prefix>_5`` and ``<prefix>_20``."""
    return {
        f"{prefix}_{n}": indicators.sma(series, col(column), n) for n in AVERAGE_SPANS
    }


def _select_output_columns(
    df: DataFrame, bars: DataFrame, numeric_cols: Sequence[str], fill: float | None
) -> DataFrame:
    """Select the other columns of ``bars`` followed by ``numeric_cols``, dropping helpers."""
    result = df.select(
        *(name for name in bars.columns if name not in numeric_cols), *numeric_cols
    )
    result = result.withColumn("volume", col("volume").cast("double"))
    return result if fill is None else result.fillna(fill, list(numeric_cols))


def daily_features(
    bars: DataFrame, series: Series = DAILY_SERIES, fill: float | None = 0.0
) -> DataFrame:
    """Forward-fill nulls in daily bars and add the 22 indicators used for training.

    ``ema_12`` is a copy of ``macd`` because downstream consumers expect that; use ``with_ema``
    for the true 12-bar EMA. Remaining numeric nulls are replaced with ``fill``.
    """
    close = col("close")
    prev_close = col("previous_close")
    filled = bars.withColumns({name: series.last_known(name) for name in DAILY_VALUES})
    spans = (*AVERAGE_SPANS, *MACD_SPANS)
    returns = indicators.simple_return(close, prev_close)
    base_features = with_ema(
        with_previous_close(filled, series), series, "close", spans
    ).withColumns(
        {
            "returns": returns,
            "log_returns": indicators.log_return(close, prev_close),
            "price_range": indicators.price_range(),
            "price_range_pct": indicators.relative_range(close),
            **moving_averages(series, "close", "sma"),
            **moving_averages(series, "volume", "volume_sma"),
            **indicators.trading_range(series),
            **macd(),
            "rsi": indicators.rsi(series, col("move")),
            "close_std": indicators.rolling_std(series, close),
            "daily_volatility": indicators.rolling_std(series, returns),
            "atr": indicators.atr(series, prev_close),
        }
    )
    k_line = indicators.stochastic_k()
    features = base_features.withColumns(
        {
            **indicators.bollinger(col("sma_20"), col("close_std")),
            "k_line": k_line,
            "d_line": indicators.stochastic_d(series, k_line),
            "volume_ratio": indicators.volume_ratio(),
            "ema_12": col("macd"),
        }
    )
    return _select_output_columns(
        features, bars, (*DAILY_VALUES, *DAILY_INDICATORS), fill
    )


def bar_ratios() -> dict[str, Column]:
    """Return the intraday indicators that depend only on the bar and its ``previous_close``."""
    close = col("close")
    prev_close = col("previous_close")
    return {
        "returns": indicators.simple_return(close, prev_close),
        "log_returns": indicators.log_ratio(close, prev_close),
        "price_range": indicators.price_range(),
        "price_range_pct": indicators.relative_range(col("open")),
    }


def live_features(
    bars: DataFrame, series: Series = SESSION_SERIES, fill: float | None = 0.0
) -> DataFrame:
    """Add the nine live scoring indicators to minute bars, filling numeric nulls with ``fill``."""
    smoothed = with_ema(
        with_previous_close(bars, series), series, "close", AVERAGE_SPANS
    )
    rsi = indicators.rsi(series, col("move"))
    features = smoothed.withColumns(
        {**bar_ratios(), **moving_averages(series, "close", "sma"), "rsi": rsi}
    )
    return _select_output_columns(features, bars, INTRADAY_NUMERIC_COLUMNS, fill)


def windowed_features(bars: DataFrame, series: Series = SESSION_SERIES) -> DataFrame:
    """Add short-window indicators to minute bars. They need no warm-up and use at most 20 bars."""
    close, ratios = col("close"), bar_ratios()
    for name in ("returns", "log_returns"):
        ratios[name] = when(col("previous_close").isNull(), 0.0).otherwise(ratios[name])
    base_features = with_previous_close(bars, series).withColumns(
        {
            **ratios,
            **{
                f"sma_{n}": indicators.partial_sma(series, close, n)
                for n in AVERAGE_SPANS
            },
            **{
                f"_closes_{n}": collect_list(close).over(series.last(n))
                for n in AVERAGE_SPANS
            },
            "rsi": indicators.partial_rsi(series, col("move")),
        }
    )
    features = base_features.withColumns(
        {
            f"ema_{n}": indicators.front_weighted_mean(col(f"_closes_{n}"))
            for n in AVERAGE_SPANS
        }
    )
    return _select_output_columns(features, bars, INTRADAY_NUMERIC_COLUMNS, fill=None)
