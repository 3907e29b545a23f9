"""Append-only logs of features and predictions as of each one-minute bar's arrival.

Each log also serves as the stream's state. A micro-batch reads back the affected sessions and
computes the batch indicators over their logged and new bars, so session state never expires and
there is no watermark. Replays are idempotent: bars that are already logged are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, min_by, sqrt, struct

from barflow.columns import MINUTE_VALUES
from barflow.functions.series import SESSION_SERIES, Series
from barflow.models import deployed
from barflow.operators.bars import with_session_date
from barflow.operators.features import INTRADAY_NUMERIC_COLUMNS, live_features
from barflow.operators.groups import with_lookup_join_hint, estimate_num_partitions
from barflow.sources.minute_store import SESSION_KEY_TYPES
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data
from barflow.sources.tables import LINEAR_MODELS, MINUTE_BARS, double_columns
from barflow.sources.versioned import VersionedTable
from barflow.streaming.pace import Pace

FEATURE_LOG_TYPES = {
    **SESSION_KEY_TYPES,
    "update_id": "bigint",
    **double_columns(*INTRADAY_NUMERIC_COLUMNS),
}

PREDICTION_LOG_TYPES = {
    **SESSION_KEY_TYPES,
    **double_columns("close", *deployed.SCORE_COLUMNS, "running_mae", "running_rmse"),
}


def _get_accepted_bars(batch_df: DataFrame, log_table: VersionedTable) -> DataFrame:
    """Return the affected sessions' existing and new bars. ``logged`` is null for new bars.

    A bar is new if it is later than all earlier arrivals in its session. The partition count scales
    with the number of bars, so a large backlog produces more window tasks rather than larger ones.
    """
    versions = with_session_date(batch_df)
    sessions = versions.select(*SESSION_SERIES.keys).distinct()
    log_df = log_table.read_near(versions)
    logged_bars = log_df.join(sessions, list(SESSION_SERIES.keys), "left_semi")
    first_versions = versions.groupBy(*SESSION_SERIES.row_key).agg(
        *(
            min_by(name, "update_id").alias(name)
            for name in ("update_id", *MINUTE_VALUES)
        )
    )
    bars = logged_bars.select(
        *SESSION_SERIES.row_key,
        col("reported_close").alias("close"),
        struct("*").alias("logged")
    ).unionByName(first_versions, allowMissingColumns=True)
    num_partitions = estimate_num_partitions(
        batch_df.sparkSession, batch_df.count() + log_df.count()
    )
    bars = bars.repartition(num_partitions, *SESSION_SERIES.keys)
    # Logged bars have a null update_id here, so they sort first.
    prev_max_time = F.max("bar_time").over(
        Series(SESSION_SERIES.keys, ("update_id",)).before()
    )
    is_stale = col("update_id").isNotNull() & (col("bar_time") <= prev_max_time)
    return bars.withColumn("is_overtaken", is_stale).filter("is_overtaken IS NOT TRUE")


def _run_log_stream(
    data_dir: str,
    output: Output,
    pace: Pace,
    name: str,
    types: dict[str, str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each batch's sessions and append the new rows to table ``name``."""
    # The log stores a missing close as 0, so keep the raw value for computing later indicators.
    stored_types = types | double_columns("reported_close")
    log_table = VersionedTable(
        output.folder / name, stored_types, partition=col("session_date")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        bars = _get_accepted_bars(batch_df, log_table).withColumn(
            "reported_close", col("close")
        )
        log_table.put(transform(bars).filter(col("update_id").isNotNull()))

    stream_df = MINUTE_BARS.stream(output.spark, data_dir, pace.files_per_batch)
    pace.for_each_batch(stream_df, output, process_batch)
    return log_table.read().select(*types)


def stream_live_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the nine intraday indicators to the ``features`` table as each new bar arrives.

    Duplicate and out-of-order bars within a session are dropped. Rows are never updated.
    """
    output = Output.at(spark, output_dir)
    return _run_log_stream(
        data_dir, output, pace, "features", FEATURE_LOG_TYPES, live_features
    )


@working_data()
def stream_scored_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each new bar once and append it to ``predictions`` with its session's running error.

    Running MAE and RMSE use the logged errors for earlier bars, even if the models have changed.
    """
    models = with_lookup_join_hint(checkpoint(LINEAR_MODELS.read(spark, data_dir)))

    def score_bars(bars: DataFrame) -> DataFrame:
        error = coalesce("logged.prediction_error", "prediction_error")
        window = SESSION_SERIES.so_far()
        running_metrics = {
            "running_mae": avg(error).over(window),
            "running_rmse": sqrt(avg(error * error).over(window)),
        }
        return deployed.score(live_features(bars), models).withColumns(running_metrics)

    output = Output.at(spark, output_dir)
    return _run_log_stream(
        data_dir, output, pace, "predictions", PREDICTION_LOG_TYPES, score_bars
    )
