"""Build the live dashboard directly from raw quote service responses.

Each response contains its symbol's full day so far, so a symbol's row depends only on its latest
response and no bars need to be stored. The highest ``poll_id`` wins, regardless of arrival order
or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barflow.functions import labels
from barflow.models import deployed
from barflow.operators import signals
from barflow.operators.bars import filter_latest_session, deduplicate_session_bars
from barflow.operators.features import live_features
from barflow.operators.versions import get_latest_records
from barflow.sources import quote_feed
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data
from barflow.sources.tables import FEED_POLLS, LINEAR_MODELS
from barflow.sources.versioned import VersionedTable
from barflow.streaming.pace import Pace

DASHBOARD_TYPES = {
    "symbol": "string",
    "poll_id": "bigint",
    "fetched_at": "timestamp",
    "status": "string",
    **signals.SNAPSHOT_TYPES,
    "last_volume": "double",
    **{f"{measure}_note": "string" for measure in labels.GRADE_THRESHOLDS},
}


def _build_dashboard_rows(lines: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each symbol's status and metrics from the parsed lines of one response per symbol."""
    bars = filter_latest_session(
        deduplicate_session_bars(quote_feed.get_poll_bars(lines), version="line_no")
    )
    snapshots = signals.build_snapshots(
        deployed.score(live_features(bars), models), volume_type="double"
    )
    notes = {
        f"{m}_note": labels.grade_description(col(f"{m}_grade"))
        for m in labels.GRADE_THRESHOLDS
    }
    is_missing_model = (col("status") == "ok") & col("n_bars").isNull()
    return (
        quote_feed.get_poll_status(lines)
        .select("symbol", "poll_id", "fetched_at", "status")
        .join(snapshots.withColumns(notes), "symbol", "left")
        .withColumn(
            "status", when(is_missing_model, "no_model").otherwise(col("status"))
        )
    )


@working_data()
def stream_polls_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert one ``dashboard`` row per polled symbol from its latest response.

    If that response is unusable, or the symbol has no usable model, the row reports the ``status``
    with null metrics rather than stale ones.
    """
    output = Output.at(spark, output_dir)
    models = checkpoint(LINEAR_MODELS.read(spark, data_dir))
    table = VersionedTable(
        output.folder / "dashboard", DASHBOARD_TYPES, ["symbol"], "poll_id"
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        lines = checkpoint(quote_feed.parse_polls(polls))
        latest_polls = get_latest_records(
            polls.select("symbol", "poll_id"), ["symbol"], "poll_id"
        )
        latest_lines = lines.join(latest_polls, ["symbol", "poll_id"], "left_semi")
        output.side_by_side(
            lambda: table.put(_build_dashboard_rows(latest_lines, models)),
            lambda: output.report_batch(
                batch_id,
                unusable_polls=quote_feed.get_unusable_polls(lines),
                unscorable_symbols=deployed.find_unscorable_symbols(models, polls),
            ),
        )

    pace.for_each_batch(
        FEED_POLLS.stream(spark, data_dir, pace.files_per_batch), output, process_batch
    )
    return table.read()
