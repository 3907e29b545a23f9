"""Trigger configuration and lifecycle management for streaming jobs."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barflow.sources.output import Output
from barflow.sources.scratch import working_data

STOP_FILE = "STOP"

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Whether a job exits after processing available data or runs ``live`` on a processing-time trigger.

    Without ``files_per_batch``, a batch reads all pending files and orders their rows itself. With
    it, a large backlog is processed incrementally, and append-only jobs require files to have
    arrived in row order. Setting ``stop``, or creating a file named ``STOP`` in the output
    directory, stops the job after its current batch. No job starts while that file exists.
    """

    live: bool = False
    refresh_seconds: int = 60
    files_per_batch: int | None = None
    stop: threading.Event = field(default_factory=threading.Event)

    def stop_requested(self, output: Output) -> bool:
        """Return whether the stop event is set or the stop file exists."""
        return self.stop.is_set() or (output.folder / STOP_FILE).exists()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output: Output,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch, then clean up its temporary data.

        Progress is checkpointed in the output directory. After a failure, the last batch is replayed.
        """
        if (output.folder / STOP_FILE).exists():
            raise FileExistsError(
                f"Remove {output.folder / STOP_FILE} to start this job again"
            )

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with working_data():
                process_batch(batch_df, batch_id)

        live_trigger = {"processingTime": f"{self.refresh_seconds} seconds"}
        query = (
            stream_df.writeStream.foreachBatch(process_with_cleanup)
            .option("checkpointLocation", output.path("progress/refresh"))
            .trigger(**(live_trigger if self.live else {"availableNow": True}))
            .start()
        )
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if self.stop_requested(output):
                    _await_current_batch(query)
                    break
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish. Interrupting it would be safe but would waste work."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        if query.awaitTermination(_POLL_SECONDS):
            return
