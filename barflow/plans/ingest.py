"""Ingest raw files, quote responses, feed batches and trades into typed bar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    year,
)

from barflow.columns import DAILY_FIELDS, DAILY_VALUES, MINUTE_VALUES, PRICES
from barflow.functions.clock import utc_date
from barflow.functions.series import DAILY_SERIES, SESSION_SERIES
from barflow.operators import bars
from barflow.plans.inputs import read_daily_series, read_latest_sessions, read_sessions
from barflow.sources import daily_files, price_files, quote_feed
from barflow.sources.files import Location
from barflow.sources.minute_store import MinuteBarStore
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data, new_working_folder
from barflow.sources.tables import (
    DAILY_BARS,
    DAILY_LINES,
    FEED_POLLS,
    MINUTE_BARS,
    PRICE_FILES,
    TRADES,
    to_ddl,
    double_columns,
)
from barflow.sources.versioned import VersionedTable

HISTORY_TYPES = {
    "symbol": "string",
    "trade_date": "date",
    **double_columns(*PRICES, "adj_close"),
    "volume": "bigint",
    "origin": "string",
}


@working_data()
def import_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import downloaded ``<symbol>.csv`` files into the ``daily_lines`` and ``daily_bars`` tables.

    ``data_dir`` is either the download directory, read recursively, or a directory containing the
    ``price_files`` table. ``output_dir`` can then be used as ``data_dir`` for all daily price jobs.
    For each symbol and date, ``is_current`` flags the last line of the latest download. Lines that
    do not match their header are written to ``quarantine``, and skipped files are reported.
    """
    output = Output.at(spark, output_dir)
    source = Location(spark, data_dir)
    if (source / PRICE_FILES.file_name).exists():
        files = price_files.stage_files(PRICE_FILES.read(spark, data_dir))
    else:
        files = price_files.read_folder(source)
    files = checkpoint(price_files.add_file_metadata(files))
    lines = price_files.lines(files)
    malformed = lines.filter("NOT fits").select(
        "file_id", "file_path", "line_no", "line_text"
    )
    skipped = files.filter("status != 'ok'").select("file_id", "file_path", "status")

    # IDs increase in file and line order. They depend on range partition sampling, so they are
    # materialized before reuse.
    sorted_lines = checkpoint(price_files.parse_data_lines(lines)).orderBy(
        "file_id", "line_no"
    )
    imported = output.save(
        "imported", sorted_lines.withColumn("row_id", monotonically_increasing_id())
    )
    raw_lines = imported.withColumnRenamed("row_id", "line_id").select(
        *DAILY_LINES.types
    )
    output.side_by_side(
        lambda: output.save(DAILY_LINES.file_name, raw_lines),
        lambda: output.save(DAILY_BARS.file_name, imported.select(*DAILY_BARS.types)),
        lambda: output.save("quarantine", malformed),
        lambda: output.report(skipped_files=skipped),
    )
    latest_ids = (
        imported.dropna(subset="trade_date")
        .groupBy(*DAILY_SERIES.row_key)
        .agg(F.max("row_id").alias("id"))
    )
    current_flags = latest_ids.select(
        col("id").alias("row_id"), lit(True).alias("is_current")
    )
    return (
        imported.join(current_flags, "row_id", "left")
        .fillna(False)
        .drop("row_id", "line_text")
    )


def load_daily_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily price files and classify every line as data, header or malformed.

    Raw lines are stored verbatim in ``landing`` so that a load can be audited against its input.
    Data lines are then written to the typed ``bars`` table and malformed lines to ``quarantine``.
    """
    output = Output.at(spark, output_dir)
    # Use JSON Lines: raw text can contain newlines and quotes, and the files must stay splittable.
    DAILY_LINES.read(spark, data_dir).write.json(
        output.path("landing"), mode="overwrite"
    )
    raw_lines = spark.read.json(
        output.path("landing"), to_ddl(DAILY_LINES.types), mode="FAILFAST"
    )
    parsed = daily_files.parse_lines(raw_lines)
    status = col("status")
    malformed = parsed.filter(status == "malformed").select(*DAILY_LINES.types)
    loaded, _ = output.side_by_side(
        lambda: output.save("bars", daily_files.data_rows(parsed)),
        lambda: output.save("quarantine", malformed),
    )
    n_missing = sum(isnull(name).cast("int") for name in DAILY_FIELDS)
    data_lines = loaded.withColumns({"status": lit("data"), "n_missing": n_missing})
    non_data_lines = parsed.filter(status != "data").select(
        "line_id", "symbol", "status"
    )
    return non_data_lines.unionByName(data_lines, allowMissingColumns=True)


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema to detect numeric columns that would load as strings."""
    return daily_files.infer_column_types(DAILY_LINES.read(spark, data_dir))


def feed_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and bar count of each quote service response."""
    return quote_feed.get_poll_status(
        quote_feed.parse_polls(FEED_POLLS.read(spark, data_dir))
    )


def normalize_feed_polls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse quote service responses into typed one-minute bars and report unusable responses."""
    lines = checkpoint(quote_feed.parse_polls(FEED_POLLS.read(spark, data_dir)))
    Output.at(spark, output_dir).report(
        unusable_polls=quote_feed.get_unusable_polls(lines)
    )
    return quote_feed.get_poll_bars(lines)


@working_data()
def upsert_minute_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, one batch at a time, into the table holding each bar's latest version.

    A batch (``delivery``) is all rows fetched on one UTC date. Each merge is an atomic commit that
    records the batch, so a resumed run skips merged batches unless they have since gained rows.
    """
    store = MinuteBarStore(Output.at(spark, output_dir).folder / "bars")
    feed = MINUTE_BARS.read(spark, data_dir).withColumn(
        "delivery", utc_date(col("fetched_at"))
    )
    batch_stats = feed.groupBy("delivery").agg(count("*"), F.max("update_id")).collect()
    labels = {
        day: f"{day}: {n_rows} rows up to {max_id}"
        for day, n_rows, max_id in batch_stats
    }
    committed_labels = store.labels()
    pending_days = sorted(
        day for day, label in labels.items() if label not in committed_labels
    )
    if pending_days:
        # Partition the feed by batch in a single pass to avoid a full scan for each merge.
        pending_bars = feed.filter(col("delivery").isin(pending_days))
        staging = Output(new_working_folder(spark, "staging"))
        staged = staging.save("deliveries", pending_bars, partition_by="delivery")
        for day in pending_days:
            store.merge(staged.filter(col("delivery") == day), labels[day])
    return store.read()


def latest_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute bars of each symbol's latest trading day, numbered from 1."""
    latest = read_latest_sessions(spark, data_dir)
    bar_no = SESSION_SERIES.row_no().cast("int").alias("bar_no")
    return latest.select(*SESSION_SERIES.row_key, bar_no, *MINUTE_VALUES)


def trades_to_minute_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all trades, including late-arriving ones, into one-minute bars and save them."""
    minute_bars = bars.trades_to_bars(TRADES.read(spark, data_dir))
    return Output.at(spark, output_dir).save("bars", minute_bars)


def merge_sessions_into_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rolled-up intraday sessions into the stored daily history.

    A session rollup is only a fallback for a date missing from the daily source, and is overwritten
    when the daily bar arrives. ``origin`` records the source of each bar.
    """
    folder = Output.at(spark, output_dir).folder / "daily_history"
    history = VersionedTable(
        folder, HISTORY_TYPES, DAILY_SERIES.row_key, partition=year("trade_date")
    )
    history.put(read_daily_series(spark, data_dir).withColumn("origin", lit("daily")))

    session_rollups = bars.roll_up_sessions(read_sessions(spark, data_dir))
    daily_bars = history.read().filter(col("origin") == "daily")
    fallback_bars = session_rollups.join(
        daily_bars, list(DAILY_SERIES.row_key), "left_anti"
    )
    history.put(fallback_bars.withColumn("origin", lit("session")))
    return history.read()


def series_head_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars and the latest bar of every daily series."""
    preview = bars.get_first_and_latest_bars(
        read_daily_series(spark, data_dir), DAILY_SERIES
    )
    return preview.select(
        *DAILY_SERIES.row_key, "row_no", "n_rows", "is_latest", *DAILY_VALUES
    )
