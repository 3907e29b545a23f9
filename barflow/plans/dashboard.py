"""Score the one-minute feed with the deployed models and compute dashboard metrics and signals.

As in the live feature set, a null close or volume is filled with 0. So is the RSI of a short or
flat session, which is therefore classified as oversold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, current_timestamp, lit

from barflow.functions.indicators import rsi
from barflow.functions.series import SESSION_SERIES
from barflow.models import deployed
from barflow.operators import signals
from barflow.operators.features import AVERAGE_SPANS, live_features, with_previous_close
from barflow.operators.smoothing import with_ema
from barflow.plans.inputs import read_latest_sessions, read_sessions
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data
from barflow.sources.tables import LINEAR_MODELS, MINUTE_BARS
from barflow.sources.versioned import VersionedTable


def _read_scored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    models = LINEAR_MODELS.read(spark, data_dir)
    return deployed.score(live_features(read_sessions(spark, data_dir)), models)


def _read_scored_latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    models = LINEAR_MODELS.read(spark, data_dir)
    return deployed.score(live_features(read_latest_sessions(spark, data_dir)), models)


def _read_unscorable_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    models = LINEAR_MODELS.read(spark, data_dir)
    bars = MINUTE_BARS.read(spark, data_dir)
    return deployed.find_unscorable_symbols(models, bars)


def _read_sessions_with_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    price_changes = with_previous_close(read_sessions(spark, data_dir), SESSION_SERIES)
    return price_changes.withColumn("rsi", rsi(SESSION_SERIES, col("move"))).fillna(0)


def load_linear_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the deployed models, save the valid ones and return each symbol's model status."""
    models = LINEAR_MODELS.read(spark, data_dir)
    valid_models = Output.at(spark, output_dir).save(
        "usable_models", deployed.filter_valid_models(models)
    )
    details = valid_models.select(
        "symbol",
        array_size("features").alias("n_features"),
        array_join("features", ",").alias("feature_list"),
        "intercept",
    )
    status = deployed.model_status(models, MINUTE_BARS.read(spark, data_dir))
    return status.join(details, "symbol", "left")


def score_minute_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every one-minute bar with its symbol's model and save the predictions and errors."""
    output = Output.at(spark, output_dir)
    scored = _read_scored_sessions(spark, data_dir).select(
        *SESSION_SERIES.row_key,
        "close",
        *deployed.SCORE_COLUMNS,
        current_timestamp().alias("prediction_time"),
    )
    saved, _ = output.side_by_side(
        lambda: output.save("scored_bars", scored),
        lambda: output.report(
            unscorable_symbols=_read_unscorable_symbols(spark, data_dir)
        ),
    )
    return saved


def prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a band of two error standard deviations around each session's predictions."""
    return signals.with_prediction_band(_read_scored_sessions(spark, data_dir)).select(
        *SESSION_SERIES.row_key,
        "close",
        "predicted_price",
        "error_std",
        "band_lower",
        "band_upper",
    )


def volume_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the one-minute bars whose volume is above their session's mean."""
    flagged = signals.with_volume_flag(read_sessions(spark, data_dir))
    return flagged.select(*SESSION_SERIES.row_key, "volume", "mean_volume", "is_above")


def session_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics and labels for every session, including historical ones."""
    return signals.build_snapshots(_read_scored_sessions(spark, data_dir))


def session_accuracy_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and grade the deployed model's accuracy in every session."""
    return signals.aggregate_sessions(
        _read_scored_sessions(spark, data_dir), signals.accuracy_panel()
    )


def prediction_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's last prediction with its last price: gap, confidence and direction."""
    return signals.aggregate_sessions(
        _read_scored_sessions(spark, data_dir), signals.outlook_panel()
    )


def session_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's price change from first to last close as up, down or flat."""
    return signals.aggregate_sessions(
        read_sessions(spark, data_dir).fillna(0), signals.price_panel()
    )


def session_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's last volume with its first and label surges."""
    return signals.aggregate_sessions(
        read_sessions(spark, data_dir).fillna(0), signals.volume_panel()
    )


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session's last RSI value to a status, a recommendation and a signal."""
    return signals.aggregate_sessions(
        _read_sessions_with_rsi(spark, data_dir), signals.rsi_panel()
    )


def ema_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a buy or sell signal from the fast and slow EMAs at each session's last bar."""
    smoothed = with_ema(
        read_sessions(spark, data_dir), SESSION_SERIES, "close", AVERAGE_SPANS
    )
    return signals.aggregate_sessions(smoothed.fillna(0), signals.ema_panel())


def market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine momentum, RSI and volume trend into a sentiment score and label per session."""
    bars = signals.with_momentum_base(_read_sessions_with_rsi(spark, data_dir))
    return signals.aggregate_sessions(bars, signals.sentiment_panel())


def signal_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the four trading signals at every bar and compute their hit rates.

    Signals are point-in-time: they match what the dashboard showed at each bar, with no look-ahead.
    """
    models = LINEAR_MODELS.read(spark, data_dir)
    Output.at(spark, output_dir).report(
        unscorable_symbols=_read_unscorable_symbols(spark, data_dir)
    )
    metrics = signals.with_point_in_time_metrics(
        live_features(read_sessions(spark, data_dir))
    )
    return signals.hit_rates(deployed.predict(metrics, models))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's per-bar chart series for each symbol's latest session."""
    return signals.chart_series(_read_scored_latest_sessions(spark, data_dir))


@working_data()
def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's ``snapshot`` and ``charts`` tables for each symbol's latest session.

    Both tables are versioned, so readers never see a partial write. Symbols with no bars or no
    valid model are reported.
    """
    output = Output.at(spark, output_dir)
    scored = checkpoint(_read_scored_latest_sessions(spark, data_dir))

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(output.folder / name, dict(df.dtypes))
        table.replace(df)
        return table.read()

    def report_excluded_symbols() -> None:
        models = LINEAR_MODELS.read(spark, data_dir)
        bars = MINUTE_BARS.read(spark, data_dir)
        models_without_bars = models.join(
            bars.select("symbol").distinct(), "symbol", "left_anti"
        )
        no_data = models_without_bars.select("symbol", lit("no_data").alias("status"))
        output.report(
            symbols_left_out=deployed.find_unscorable_symbols(models, bars).unionByName(
                no_data
            )
        )

    snapshot, *_ = output.side_by_side(
        lambda: publish("snapshot", signals.build_snapshots(scored)),
        lambda: publish("charts", signals.chart_series(scored)),
        report_excluded_symbols,
    )
    return snapshot
