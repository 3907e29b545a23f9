"""The persisted table of one-minute bars, maintained by both batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.columns import PRICES
from barflow.operators.bars import with_session_date
from barflow.operators.versions import get_latest_records
from barflow.sources.files import Location
from barflow.sources.tables import double_columns
from barflow.sources.versioned import VersionedTable

SESSION_KEY_TYPES = {
    "symbol": "string",
    "session_date": "date",
    "bar_time": "timestamp",
}

MINUTE_STORE_TYPES = {
    **SESSION_KEY_TYPES,
    "update_id": "bigint",
    **double_columns(*PRICES),
    "volume": "bigint",
    "fetched_at": "timestamp",
}


class MinuteBarStore(VersionedTable):
    """The latest version of every one-minute bar, partitioned by trading day."""

    def __init__(self, folder: Location):
        day = col("session_date")
        super().__init__(
            folder, MINUTE_STORE_TYPES, list(SESSION_KEY_TYPES), "update_id", day
        )

    def merge(self, minute_bars: DataFrame, label: str | None = None) -> None:
        """Upsert bars into the table, handling duplicate and out-of-order input."""
        self.put(
            get_latest_records(with_session_date(minute_bars), self.keys, self.version),
            label,
        )
