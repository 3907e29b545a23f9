"""Aggregate the live trade stream into finalized one-minute bars and trading signals.

Trades arrive in ``reported_at`` order, so a minute's bar is final once a batch contains a trade
reported after that minute's deadline. There is no watermark and nothing is dropped: every priced
trade ends up in exactly one bar or in the late trades table. Each step skips rows already in its
target table, so full or partial batch replays are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, unix_seconds, when

from barflow.columns import PRICES
from barflow.functions import clock, labels
from barflow.functions.series import SESSION_SERIES
from barflow.operators.bars import (
    BAR_SECONDS,
    filter_priced_trades,
    trade_bar_aggregates,
    with_session_date,
)
from barflow.operators.features import live_features
from barflow.sources.minute_store import SESSION_KEY_TYPES
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint, working_data
from barflow.sources.tables import TRADES, double_columns
from barflow.sources.versioned import VersionedTable
from barflow.streaming.pace import Pace

# A trade is late if it is reported more than this long after the end of its minute.
ALLOWED_LATENESS_SECONDS = 600

MINUTE_KEY_TYPES = {"symbol": "string", "bar_time": "timestamp"}
BAR_TYPES = {
    **MINUTE_KEY_TYPES,
    **double_columns(*PRICES),
    "volume": "bigint",
    "n_trades": "bigint",
}
SIGNAL_TYPES = {
    **SESSION_KEY_TYPES,
    **double_columns("close", "ema_5", "ema_20", "rsi"),
    "ema_signal": "string",
    "rsi_signal": "string",
}

_MINUTE_KEY = list(MINUTE_KEY_TYPES)


def _reporting_deadline() -> Column:
    return clock.plus_seconds(col("bar_time"), BAR_SECONDS + ALLOWED_LATENESS_SECONDS)


def _read_recent_rows(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Read stored rows that may share a minute with ``df``, so joins do not grow through the day."""
    return table.read_near(df).filter(
        col("bar_time") >= df.agg(F.min("bar_time")).scalar()
    )


class _TradeTables:
    """State and output tables of a trade streaming job.

    The ``after_closing`` callback receives the bars table and the minutes just finalized.
    """

    def __init__(
        self,
        output: Output,
        after_closing: Callable[[VersionedTable, DataFrame], None] | None,
    ):
        folder = output.folder
        types = TRADES.types | MINUTE_KEY_TYPES
        day = clock.session_date(col("bar_time"))
        hour = unix_seconds(clock.interval_start(col("bar_time"), 3600))
        self._output = output
        self._after_closing = after_closing
        self.bars = VersionedTable(folder / "bars", BAR_TYPES, partition=day)
        self.counted = VersionedTable(folder / "counted_trades", types, partition=hour)
        self.open_minutes = VersionedTable(folder / "open_minutes", MINUTE_KEY_TYPES)
        self.set_aside = VersionedTable(
            folder / "late_trades",
            types | {"reason": "string"},
            ["trade_id"],
            partition=day,
        )

    def follow(self, data_dir: str, pace: Pace, tape_goes_on: bool) -> None:
        """Consume the trade stream and, if it has ended, finalize the remaining open minutes."""
        trade_stream = TRADES.stream(self._output.spark, data_dir, pace.files_per_batch)
        pace.for_each_batch(trade_stream, self._output, self._take)
        if not (pace.live or tape_goes_on or pace.stop_requested(self._output)):
            with working_data():
                self._close(self.open_minutes.read(), lit(True))

    def _take(self, batch_df: DataFrame, _batch_id: int) -> None:
        bar_time = clock.interval_start(col("traded_at"), BAR_SECONDS)
        trades = filter_priced_trades(batch_df).withColumn("bar_time", bar_time)
        on_time_trades = trades.filter(col("reported_at") <= _reporting_deadline())
        emitted_bars = _read_recent_rows(self.bars, on_time_trades).select(
            *_MINUTE_KEY, "n_trades"
        )
        reason = when(col("reported_at") > _reporting_deadline(), "reported_late").when(
            col("n_trades").isNotNull(), "bar_already_emitted"
        )
        new_trades = checkpoint(
            trades.distinct()
            .join(
                _read_recent_rows(self.counted, on_time_trades), "trade_id", "left_anti"
            )
            .join(emitted_bars, _MINUTE_KEY, "left")
            .withColumn("reason", reason)
        )
        minutes, max_reported_micros, *_ = self._output.side_by_side(
            lambda: checkpoint(
                self.open_minutes.read()
                .union(on_time_trades.select(*_MINUTE_KEY))
                .distinct()
            ),
            lambda: batch_df.agg(F.max(unix_micros("reported_at"))).first()[0],
            lambda: self.set_aside.put(new_trades.filter("reason IS NOT NULL")),
            lambda: self.counted.put(new_trades.filter("reason IS NULL")),
        )
        if max_reported_micros is not None:
            self._close(
                minutes, unix_micros(_reporting_deadline()) < max_reported_micros
            )

    def _close(self, minutes: DataFrame, is_due: Column) -> None:
        """Emit bars for the minutes that are due, and only then remove them from ``open_minutes``."""
        due_minutes = minutes.filter(is_due)
        if not due_minutes.isEmpty():
            new_minutes = due_minutes.join(
                _read_recent_rows(self.bars, due_minutes), _MINUTE_KEY, "left_anti"
            )
            bars = (
                _read_recent_rows(self.counted, due_minutes)
                .groupBy(*_MINUTE_KEY)
                .agg(*trade_bar_aggregates())
            )
            self.bars.put(bars.join(new_minutes, _MINUTE_KEY, "left_semi"))
            if self._after_closing:
                self._after_closing(self.bars, due_minutes)
        self.open_minutes.replace(minutes.filter(~is_due))


def stream_trade_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    tape_goes_on: bool = False,
) -> DataFrame:
    """Append finalized one-minute bars to ``bars`` and late-arriving trades to ``late_trades``.

    A non-live run assumes the stream has ended and also finalizes the remaining open minutes. If a
    later run receives a trade for one of those minutes, it goes to ``late_trades`` with the reason
    ``bar_already_emitted``. To catch up in the middle of a trading day, pass ``tape_goes_on``,
    which leaves open bars for the next run.
    """
    tables = _TradeTables(Output.at(spark, output_dir), after_closing=None)
    tables.follow(data_dir, pace, tape_goes_on)
    return tables.bars.read()


def stream_trades_to_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    tape_goes_on: bool = False,
) -> DataFrame:
    """Build bars as in ``stream_trade_bars`` and append each bar's trading signals to ``signals``."""
    output = Output.at(spark, output_dir)
    table = VersionedTable(
        output.folder / "signals", SIGNAL_TYPES, partition=col("session_date")
    )

    def append_signals(bars: VersionedTable, closed_minutes: DataFrame) -> None:
        closed_minutes = with_session_date(closed_minutes)
        sessions = closed_minutes.select(*SESSION_SERIES.keys).distinct()
        session_bars = with_session_date(bars.read_near(closed_minutes)).join(
            sessions, list(SESSION_SERIES.keys)
        )
        signals = live_features(session_bars).withColumns(
            {
                "ema_signal": labels.ema_signal(col("ema_5"), col("ema_20")),
                "rsi_signal": labels.rsi_signal(col("rsi")),
            }
        )
        table.put(
            signals.join(table.read_near(closed_minutes), _MINUTE_KEY, "left_anti")
        )

    _TradeTables(output, after_closing=append_signals).follow(
        data_dir, pace, tape_goes_on
    )
    return table.read()
