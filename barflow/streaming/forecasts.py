"""Streaming jobs that publish predictions, dashboard snapshots and chart series from one-minute bars.

A late or revised bar changes every later indicator in its session. Each micro-batch is therefore
merged into the stored bars, and the affected sessions are recomputed with the batch operators; no
other session is written. Every step is idempotent, so replaying a batch is safe.
"""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from barflow.functions.series import SESSION_SERIES
from barflow.models import deployed
from barflow.operators import signals
from barflow.operators.bars import filter_latest_session, with_session_date
from barflow.operators.features import live_features, windowed_features
from barflow.operators.versions import get_latest_records
from barflow.sources.minute_store import SESSION_KEY_TYPES, MinuteBarStore
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data
from barflow.sources.tables import LINEAR_MODELS, MINUTE_BARS, double_columns
from barflow.sources.versioned import VersionedTable
from barflow.streaming.pace import Pace

log = logging.getLogger(__name__)

LATEST_PREDICTION_TYPES = {
    "symbol": "string",
    "bar_time": "timestamp",
    **double_columns("close", *deployed.SCORE_COLUMNS),
    "prediction_time": "timestamp",
}

DAY_PREDICTION_TYPES = {
    "symbol": "string",
    "bar_time": "timestamp",
    **double_columns(
        "predicted_price", "actual_price", "prediction_error", "prediction_error_pct"
    ),
}

CHART_TYPES = {
    **SESSION_KEY_TYPES,
    **double_columns(
        "close", "predicted_price", "band_upper", "ema_5", "ema_20", "rsi"
    ),
    "volume": "bigint",
    "is_above": "boolean",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows (``fetched``) and all ``bars`` of the sessions they affect."""

    batch_id: int
    started: float
    fetched: DataFrame
    bars: DataFrame
    models: DataFrame


@working_data()
def _run_feed_stream(
    data_dir: str, output: Output, pace: Pace, publish: Callable[[MicroBatch], None]
) -> None:
    """Load the models once, then merge each micro-batch into ``bars`` and call ``publish``."""
    models = checkpoint(LINEAR_MODELS.read(output.spark, data_dir))
    store = MinuteBarStore(output.folder / "bars")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        sessions = with_session_date(batch_df).select(*SESSION_SERIES.keys)
        unscorable = deployed.find_unscorable_symbols(models, batch_df)
        read_scope, *_ = output.side_by_side(
            lambda: store.reach_of(sessions),
            lambda: store.merge(batch_df),
            lambda: output.report_batch(batch_id, unscorable_symbols=unscorable),
        )
        bars = store.read(read_scope).join(
            sessions.distinct(), list(SESSION_SERIES.keys), "left_semi"
        )
        publish(MicroBatch(batch_id, start_time, batch_df, bars, models))

    feed = MINUTE_BARS.stream(output.spark, data_dir, pace.files_per_batch)
    pace.for_each_batch(feed, output, process_batch)


def live_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each symbol's latest price, prediction and error into the ``newest`` table."""
    output = Output.at(spark, output_dir)
    table = VersionedTable(
        output.folder / "newest", LATEST_PREDICTION_TYPES, ["symbol"], "bar_time"
    )

    def publish(batch: MicroBatch) -> None:
        latest_bars = get_latest_records(
            live_features(batch.bars), ["symbol"], "bar_time"
        )
        scored = deployed.score(latest_bars, batch.models)
        table.put(scored.withColumn("prediction_time", current_timestamp()))

    _run_feed_stream(data_dir, output, pace, publish)
    return table.read()


def windowed_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish short-window ``predictions`` for each symbol's latest session.

    Each symbol's latest prediction is also upserted into ``newest``. Row counts and duration for
    every micro-batch are logged to ``reports/refreshes``.
    """
    output = Output.at(spark, output_dir)
    folder = output.folder
    types = DAY_PREDICTION_TYPES | SESSION_KEY_TYPES
    predictions = VersionedTable(
        folder / "predictions", types, ["symbol"], "session_date"
    )
    latest_predictions = VersionedTable(
        folder / "newest", types, ["symbol"], "bar_time"
    )

    def publish(batch: MicroBatch) -> None:
        scored = deployed.score(
            windowed_features(filter_latest_session(batch.bars)), batch.models
        )
        updates = checkpoint(
            scored.withColumnRenamed("close", "actual_price").select(*types)
        )
        n_fetched, n_scored, *_ = output.side_by_side(
            batch.fetched.count,
            updates.count,
            lambda: predictions.put(updates),
            lambda: latest_predictions.put(
                get_latest_records(updates, ["symbol"], "bar_time")
            ),
        )
        metrics = {
            "batch_id": batch.batch_id,
            "rows_fetched": n_fetched,
            "rows_scored": n_scored,
            "seconds": time.monotonic() - batch.started,
        }
        log.info("Refreshed: %s", metrics)
        report_path = (
            output.folder / f"reports/refreshes/{batch.batch_id}-{time.time_ns()}.json"
        )
        report_path.create(json.dumps(metrics).encode())

    _run_feed_stream(data_dir, output, pace, publish)
    return predictions.read().select(*DAY_PREDICTION_TYPES)


def stream_session_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert dashboard metrics into ``snapshots`` for every affected session, regardless of age."""
    output = Output.at(spark, output_dir)
    folder = output.folder / "snapshots"
    partition_col = col("session_date")
    table = VersionedTable(
        folder, signals.SNAPSHOT_TYPES, SESSION_SERIES.keys, partition=partition_col
    )

    def publish(batch: MicroBatch) -> None:
        scored = deployed.score(live_features(batch.bars), batch.models)
        table.put(signals.build_snapshots(scored))

    _run_feed_stream(data_dir, output, pace, publish)
    return table.read()


def stream_chart_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish the dashboard chart series for each symbol's latest session to ``charts``.

    Any bar changes the band and mean volume of its entire session, so all series of an affected
    symbol are recomputed. A newer session overwrites them; an older session never does.
    """
    output = Output.at(spark, output_dir)
    table = VersionedTable(
        output.folder / "charts", CHART_TYPES, ["symbol"], "session_date"
    )

    def publish(batch: MicroBatch) -> None:
        # The feature set stores volume as a double, so preserve the integer in a separate column.
        bars = filter_latest_session(batch.bars).withColumn(
            "shares", coalesce("volume", lit(0))
        )
        scored = deployed.score(live_features(bars), batch.models)
        table.put(signals.chart_series(scored.withColumn("volume", col("shares"))))

    _run_feed_stream(data_dir, output, pace, publish)
    return table.read()
