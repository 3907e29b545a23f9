"""Metrics and labels for the market dashboard, per trading session and per bar.

The input is the live feature set, or the subset of columns that a panel reads. It must already be
scored for panels that use predictions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lead,
    max_by,
    min_by,
    stddev_pop,
    when,
)

from barflow.functions import labels
from barflow.functions.errors import error_metrics
from barflow.functions.numbers import alias_columns, percent_change, percent_of
from barflow.functions.series import SESSION_SERIES

# Momentum spans five closes, and is only reported once the session is longer than that.
MOMENTUM_BARS = 5

# Sentiment score weights for momentum, 100 - RSI and the volume trend.
SENTIMENT_WEIGHTS = (0.4, 0.3, 0.3)

# Half-width of the prediction band, in standard deviations of the session's prediction errors.
BAND_WIDTH = 2

SNAPSHOT_TYPES = {
    "symbol": "string",
    "session_date": "date",
    "n_bars": "bigint",
    "last_time": "timestamp",
    "last_close": "double",
    "price_change_pct": "double",
    "trend": "string",
    "predicted_price": "double",
    "gap_pct": "double",
    "gap_tier": "string",
    "confidence": "double",
    "direction": "string",
    "rsi": "double",
    "rsi_status": "string",
    "rsi_advice": "string",
    "rsi_signal": "string",
    "last_volume": "bigint",
    "volume_change_pct": "double",
    "volume_label": "string",
    "mae": "double",
    "rmse": "double",
    "mape": "double",
    "mae_grade": "string",
    "rmse_grade": "string",
    "mape_grade": "string",
    "ema_signal": "string",
    "momentum_pct": "double",
    "volume_trend_pct": "double",
    "sentiment_score": "double",
    "sentiment": "string",
}


# A dashboard panel: aggregates over a session's bars, and the columns derived from them.
Panel = tuple[dict[str, Column], dict[str, Column]]


def _first_by_time(name: str) -> Column:
    return min_by(name, "bar_time")


def _last_by_time(name: str) -> Column:
    return max_by(name, "bar_time")


def price_panel() -> Panel:
    """Build the panel for the percent change from the session's first close to its last."""
    aggregates = {
        "n_bars": count("*"),
        "last_time": F.max("bar_time"),
        "first_close": _first_by_time("close"),
        "last_close": _last_by_time("close"),
    }
    change = percent_change(col("first_close"), col("last_close"))
    return aggregates, {"price_change_pct": change, "trend": labels.trend(change)}


def volume_panel(volume_type: str = "bigint") -> Panel:
    """Build the panel for the first-to-last volume change; 0 if the first bar has no volume."""
    aggregates = {
        "first_volume": _first_by_time("volume").cast(volume_type),
        "last_volume": _last_by_time("volume").cast(volume_type),
    }
    first_volume = col("first_volume")
    change = when(
        first_volume > 0, percent_change(first_volume, col("last_volume"))
    ).otherwise(0.0)
    return aggregates, {
        "volume_change_pct": change,
        "volume_label": labels.volume_label(change),
    }


def rsi_panel() -> Panel:
    """Build the panel for the latest RSI and its status, advice and signal labels."""
    status = labels.rsi_status(col("rsi"))
    return {"rsi": _last_by_time("rsi")}, {
        "rsi_status": status,
        "rsi_advice": labels.rsi_advice(status),
        "rsi_signal": labels.rsi_signal(col("rsi")),
    }


def ema_panel() -> Panel:
    """Build the panel for the latest fast and slow EMAs and their signal."""
    aggregates = {"ema_5": _last_by_time("ema_5"), "ema_20": _last_by_time("ema_20")}
    return aggregates, {"ema_signal": labels.ema_signal(col("ema_5"), col("ema_20"))}


def with_momentum_base(bars: DataFrame) -> DataFrame:
    """Add the lagged close that ``sentiment_panel`` uses as the momentum baseline."""
    return bars.withColumn(
        "momentum_base", SESSION_SERIES.previous("close", MOMENTUM_BARS - 1)
    )


def _momentum(n_bars: Column, base_close: Column, close: Column) -> Column:
    return when(n_bars > MOMENTUM_BARS, percent_change(base_close, close)).otherwise(
        0.0
    )


def _sentiment_score() -> Column:
    terms = (col("momentum_pct"), 100 - col("rsi"), col("volume_trend_pct"))
    return sum(weight * term for weight, term in zip(SENTIMENT_WEIGHTS, terms)) / 100


def sentiment_panel() -> Panel:
    """Build the panel for a weighted score of momentum, RSI and latest versus mean volume."""
    aggregates = {
        "rsi": _last_by_time("rsi"),
        "momentum_pct": _momentum(
            count("*"), _last_by_time("momentum_base"), _last_by_time("close")
        ),
        "volume_trend_pct": percent_change(avg("volume"), _last_by_time("volume")),
    }
    score = _sentiment_score()
    return aggregates, {"sentiment_score": score, "sentiment": labels.sentiment(score)}


def outlook_panel() -> Panel:
    """Build the panel comparing the latest prediction with the latest close."""
    aggregates = {
        "last_close": _last_by_time("close"),
        "predicted_price": _last_by_time("predicted_price"),
    }
    gap_pct = percent_change(col("last_close"), col("predicted_price"))
    return aggregates, {
        "gap_pct": gap_pct,
        "gap_tier": labels.gap_tier(gap_pct),
        "confidence": 100 - F.abs(gap_pct),
        "direction": labels.direction(gap_pct),
    }


def accuracy_panel() -> Panel:
    """Build the panel for the model's error metrics over the session and their grades."""
    all_metrics = error_metrics(col("close"), col("predicted_price"))
    errors = {name: all_metrics[name] for name in labels.GRADE_THRESHOLDS}
    grades = {f"{name}_grade": labels.grade(name, col(name)) for name in errors}
    return {"n_bars": count("*"), **errors}, grades


def aggregate_sessions(bars: DataFrame, *panels: Panel) -> DataFrame:
    """Return one row per session with the given panels' columns, using a single aggregation."""
    aggregates, derived = {}, {}
    for panel_aggregates, panel_derived in panels:
        aggregates |= panel_aggregates
        derived |= panel_derived
    return (
        bars.groupBy(*SESSION_SERIES.keys)
        .agg(*alias_columns(aggregates))
        .withColumns(derived)
    )


def build_snapshots(scored: DataFrame, volume_type: str = "bigint") -> DataFrame:
    """Return one row per session with all dashboard metrics and labels."""
    market_panels = (
        price_panel(),
        volume_panel(volume_type),
        rsi_panel(),
        ema_panel(),
        sentiment_panel(),
    )
    sessions = aggregate_sessions(
        with_momentum_base(scored), *market_panels, outlook_panel(), accuracy_panel()
    )
    return sessions.select(*SNAPSHOT_TYPES)


def with_point_in_time_metrics(bars: DataFrame) -> DataFrame:
    """Add the session metrics as of each bar, and ``next_close`` for evaluating signals."""
    running_avg_volume = avg("volume").over(SESSION_SERIES.so_far())
    return with_momentum_base(bars).withColumns(
        {
            "momentum_pct": _momentum(
                SESSION_SERIES.row_no(), col("momentum_base"), col("close")
            ),
            "volume_trend_pct": percent_change(running_avg_volume, col("volume")),
            "next_close": lead("close").over(SESSION_SERIES.ordered()),
        }
    )


def hit_rates(scored: DataFrame) -> DataFrame:
    """Compute next-bar hit rates per signal value from scored ``with_point_in_time_metrics`` rows.

    Only bars with a positive close and next close count. Non-directional signals have null hits.
    """
    close = col("close")
    next_close = col("next_close")
    signal_value = col("signal_value")
    signals = {
        "ema_signal": labels.ema_signal(col("ema_5"), col("ema_20")),
        "rsi_signal": labels.rsi_signal(col("rsi")),
        "direction": labels.direction(percent_change(close, col("predicted_price"))),
        "sentiment": labels.sentiment(_sentiment_score()),
    }
    is_hit = when(signal_value.isin(*labels.RISING_SIGNALS), next_close > close).when(
        signal_value.isin(*labels.FALLING_SIGNALS), next_close < close
    )
    n_bars = count("*")
    n_hits = F.sum(is_hit.cast("int"))
    aggregates = {
        "n_bars": n_bars,
        "n_hits": n_hits,
        "hit_pct": percent_of(n_hits, n_bars),
        "mean_return_pct": avg(percent_change(close, next_close)),
    }
    return (
        scored.filter((close > 0) & (next_close > 0))
        .withColumns(signals)
        .unpivot(
            ["symbol", "close", "next_close"],
            list(signals),
            "signal_name",
            "signal_value",
        )
        .groupBy("symbol", "signal_name", "signal_value")
        .agg(*alias_columns(aggregates))
    )


def with_prediction_band(scored: DataFrame) -> DataFrame:
    """Add a band around each prediction, sized by the full session's error standard deviation."""
    predicted = col("predicted_price")
    error_std = stddev_pop(col("close") - predicted).over(SESSION_SERIES.whole())
    half_width = BAND_WIDTH * col("error_std")
    return scored.withColumn("error_std", error_std).withColumns(
        {"band_lower": predicted - half_width, "band_upper": predicted + half_width}
    )


def with_volume_flag(bars: DataFrame) -> DataFrame:
    """Add the session's ``mean_volume`` and an ``is_above`` flag, filling null volume with 0."""
    filled = bars.fillna(0, ["volume"])
    averaged = filled.withColumn(
        "mean_volume", avg("volume").over(SESSION_SERIES.whole())
    )
    return averaged.withColumn("is_above", col("volume") > col("mean_volume"))


def chart_series(scored: DataFrame) -> DataFrame:
    """Return the per-bar values for the price, moving average, RSI and volume charts."""
    price_cols = (
        "close",
        "predicted_price",
        "band_lower",
        "band_upper",
        "ema_5",
        "ema_20",
    )
    chart_df = with_volume_flag(with_prediction_band(scored))
    return chart_df.select(
        *SESSION_SERIES.row_key, *price_cols, "rsi", "volume", "is_above"
    )
