"""Incrementally update stored tables from quote responses and nightly loads.

Each batch is an upsert in which the highest version wins, so the result is independent of batch
boundaries, batch order and replays. A batch writes only its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from barflow.columns import MINUTE_VALUES
from barflow.functions.clock import session_date
from barflow.functions.series import DAILY_SERIES
from barflow.operators.features import daily_features
from barflow.operators.versions import get_latest_records
from barflow.sources import quote_feed
from barflow.sources.csv_tables import FEATURE_TYPES
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint
from barflow.sources.tables import DAILY_BARS, FEED_POLLS, double_columns
from barflow.sources.versioned import VersionedTable
from barflow.streaming.pace import Pace

POLLED_BAR_TYPES = {
    "symbol": "string",
    "bar_time": "timestamp",
    "poll_id": "bigint",
    **double_columns(*MINUTE_VALUES),
}


def stream_poll_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest quote service responses and upsert the latest version of each bar into ``bars``."""
    output = Output.at(spark, output_dir)
    keys = ("symbol", "bar_time")
    trading_day = session_date(col("bar_time"))
    table = VersionedTable(
        output.folder / "bars", POLLED_BAR_TYPES, keys, "poll_id", trading_day
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        lines = checkpoint(quote_feed.parse_polls(polls))
        poll_bars = get_latest_records(
            quote_feed.get_poll_bars(lines), (*keys, "poll_id"), "line_no"
        )
        output.side_by_side(
            lambda: table.put(get_latest_records(poll_bars, keys, "poll_id")),
            lambda: output.report_batch(
                batch_id, unusable_polls=quote_feed.get_unusable_polls(lines)
            ),
        )

    pace.for_each_batch(
        FEED_POLLS.stream(spark, data_dir, pace.files_per_batch), output, process_batch
    )
    return table.read()


def stream_daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the daily ``features`` table as loads add new days and correct earlier ones.

    A day affects all later rows of its symbol through forward fills and recursive averages, so
    each symbol's rows are replaced starting from its earliest date in the batch.
    """
    output = Output.at(spark, output_dir)
    # Recomputation reads each affected symbol's full history, so bars are not partitioned by time.
    bars = VersionedTable(
        output.folder / "bars", DAILY_BARS.types, DAILY_SERIES.row_key, "row_id"
    )
    features = VersionedTable(
        output.folder / "features",
        FEATURE_TYPES,
        DAILY_SERIES.row_key,
        partition=year("trade_date"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_bars = batch_df.dropna(subset="trade_date")
        bars.put(get_latest_records(valid_bars, DAILY_SERIES.row_key, "row_id"))
        # Every action on the batch rereads its files, so checkpoint one row per symbol and reuse it.
        changes = checkpoint(
            valid_bars.groupBy("symbol").agg(F.min("trade_date").alias("changed_from"))
        )
        histories = bars.read_near(changes).join(changes, "symbol")
        features.put(daily_features(histories).filter("trade_date >= changed_from"))

    pace.for_each_batch(
        DAILY_BARS.stream(spark, data_dir, pace.files_per_batch), output, process_batch
    )
    return features.read()
