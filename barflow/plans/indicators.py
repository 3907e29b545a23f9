"""Compute individual technical indicators over each symbol's history.

Unless a job says otherwise, gaps are not filled and an indicator is null where it is undefined.
There is no look-ahead: no row depends on a later one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions import indicators, labels
from barflow.functions.numbers import alias_columns
from barflow.functions.series import DAILY_SERIES, TRADE_SERIES, Series
from barflow.operators import features
from barflow.operators.bars import filter_priced_trades
from barflow.operators.features import AVERAGE_SPANS, with_previous_close
from barflow.operators.groups import Groups
from barflow.operators.long_series import split_skewed_series
from barflow.operators.smoothing import MACD_SPANS, macd, ema_lookback_rows, with_ema
from barflow.plans.inputs import read_daily_series
from barflow.sources.tables import TRADES


def _select_daily_indicators(bars: DataFrame, **columns: Column) -> DataFrame:
    return bars.select(*DAILY_SERIES.row_key, *alias_columns(columns))


def _read_with_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_previous_close(read_daily_series(spark, data_dir), DAILY_SERIES)


def returns_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily simple and log returns and the high-low range, as fractions."""
    close = col("close")
    previous_close = col("previous_close")
    return _select_daily_indicators(
        _read_with_previous_close(spark, data_dir),
        returns=indicators.simple_return(close, previous_close),
        log_returns=indicators.log_return(close, previous_close),
        price_range=indicators.price_range(),
        range_over_close=indicators.relative_range(close),
        range_over_open=indicators.relative_range(col("open")),
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar and 20-bar SMAs of the close, over both full and partial windows."""
    close = col("close")
    return _select_daily_indicators(
        read_daily_series(spark, data_dir),
        **features.moving_averages(DAILY_SERIES, "close", "sma"),
        **{
            f"partial_{n}": indicators.partial_sma(DAILY_SERIES, close, n)
            for n in AVERAGE_SPANS
        },
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EMAs of the close with spans 5, 12, 20 and 26."""
    closes = read_daily_series(spark, data_dir).select(*DAILY_SERIES.row_key, "close")
    return with_ema(closes, DAILY_SERIES, "close", (5, 12, 20, 26)).drop("close")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI and its underlying simple moving averages of gains and losses."""
    price_change = col("move")
    return _select_daily_indicators(
        _read_with_previous_close(spark, data_dir),
        avg_gain=indicators.sma(
            DAILY_SERIES, indicators.gain(price_change), indicators.RSI_BARS
        ),
        avg_loss=indicators.sma(
            DAILY_SERIES, indicators.loss(price_change), indicators.RSI_BARS
        ),
        rsi=indicators.rsi(DAILY_SERIES, price_change),
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-bar SMA of the close."""
    rolling_stats = _select_daily_indicators(
        read_daily_series(spark, data_dir),
        mean=indicators.sma(DAILY_SERIES, col("close"), 20),
        std=indicators.rolling_std(DAILY_SERIES, col("close"), 20),
    )
    return _select_daily_indicators(
        rolling_stats, **indicators.bollinger(col("mean"), col("std"))
    )


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator (%K) and its 3-bar moving average (%D)."""
    bars_with_range = read_daily_series(spark, data_dir).withColumns(
        indicators.trading_range(DAILY_SERIES)
    )
    k_values = _select_daily_indicators(
        bars_with_range, k_line=indicators.stochastic_k()
    )
    return k_values.withColumn(
        "d_line", indicators.stochastic_d(DAILY_SERIES, col("k_line"))
    )


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the volume, and each day's volume relative to its recent mean."""
    sma_columns = features.moving_averages(DAILY_SERIES, "volume", "volume_sma")
    volumes = _select_daily_indicators(
        read_daily_series(spark, data_dir), volume=col("volume"), **sma_columns
    )
    return volumes.withColumn("volume_ratio", indicators.volume_ratio()).drop("volume")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence divergence (MACD) of the close and its signal line."""
    smoothed = with_ema(
        read_daily_series(spark, data_dir), DAILY_SERIES, "close", MACD_SPANS
    )
    return _select_daily_indicators(smoothed, **macd())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility as the standard deviation of the last 20 daily returns."""
    returns = returns_and_ranges(spark, data_dir)
    return _select_daily_indicators(
        returns, daily_volatility=indicators.rolling_std(DAILY_SERIES, col("returns"))
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's true range, which includes overnight gaps, and its 14-bar mean (ATR)."""
    previous_close = col("previous_close")
    return _select_daily_indicators(
        _read_with_previous_close(spark, data_dir),
        true_range=indicators.true_range(previous_close),
        atr=indicators.atr(DAILY_SERIES, previous_close),
    )


def daily_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, moving averages, RSI and RSI signal for screening.

    Closes are forward-filled first, so one missing close does not null out a symbol's indicators.
    """
    closes = _select_daily_indicators(
        read_daily_series(spark, data_dir), close=DAILY_SERIES.last_known("close")
    )
    daily_indicators = _select_daily_indicators(
        with_previous_close(closes, DAILY_SERIES),
        close=col("close"),
        **features.moving_averages(DAILY_SERIES, "close", "sma"),
        rsi=indicators.rsi(DAILY_SERIES, col("move")),
        is_latest=DAILY_SERIES.row_no() == DAILY_SERIES.length(),
    )
    latest = daily_indicators.filter("is_latest").drop("is_latest")
    return latest.withColumn("rsi_signal", labels.rsi_signal(col("rsi")))


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick-level SMA, EMAs and MACD, continuing across trading days.

    Skewed symbols are split into chunks, each with enough preceding trades to warm up the averages.
    """
    spans = (*AVERAGE_SPANS, *MACD_SPANS)

    def with_indicators(df: DataFrame, series: Series) -> DataFrame:
        trades_with_sma = df.withColumn(
            "sma_20", indicators.sma(series, col("price"), 20)
        )
        return with_ema(trades_with_sma, series, "price", spans).withColumns(macd())

    trades = filter_priced_trades(TRADES.read(spark, data_dir)).select(
        *TRADE_SERIES.row_key, "price"
    )
    symbol_groups = Groups.measure(trades, TRADE_SERIES.keys)
    chunks = split_skewed_series(
        trades,
        TRADE_SERIES,
        symbol_groups,
        history=ema_lookback_rows(max(spans)),
        distinct=True,
    )
    trade_no = col("row_no").alias("trade_no")
    return chunks.apply(with_indicators).select(
        "trade_id",
        "symbol",
        trade_no,
        "sma_20",
        "ema_5",
        "ema_20",
        "macd",
        "macd_signal",
    )
