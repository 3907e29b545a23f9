"""The input tables and their declared schemas.

A data folder holds each table as ``<name>.parquet``, either one file or a folder of files.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import PRICES
from barflow.sources.files import Location


def to_ddl(types: dict[str, str]) -> str:
    """Convert a ``{column: type}`` mapping to a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def double_columns(*names: str) -> dict[str, str]:
    """Return schema entries that declare all of ``names`` as doubles."""
    return dict.fromkeys(names, "double")


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the table."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table. Reads convert NaN to null so missing values are represented alike."""

    name: str
    types: dict[str, str]

    @property
    def file_name(self) -> str:
        """The table's file or folder name within a data folder."""
        return f"{self.name}.parquet"

    def location(self, spark: SparkSession, data_dir: str) -> Location:
        """Return the table's location in ``data_dir``, raising if it does not exist."""
        location = Location(spark, data_dir) / self.file_name
        if not location.exists():
            raise FileNotFoundError(
                f"The table {self.name} is absent: there is no {location}"
            )
        return location

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Validate that all declared columns exist; ``read`` would fill missing ones with nulls."""
        stored_df = spark.read.parquet(self.location(spark, data_dir).path)
        require_columns(stored_df.columns, self.types, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        path = self.location(spark, data_dir).path
        return self._without_nan(spark.read.schema(to_ddl(self.types)).parquet(path))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, in file arrival order."""
        location = self.location(spark, data_dir)
        if location.is_file():
            # The file source requires a folder or a glob, so use a glob matching only this file.
            location = Location(spark, data_dir) / f"{{{self.file_name}}}"
        reader = spark.readStream.schema(to_ddl(self.types))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._without_nan(reader.parquet(location.path))

    def _without_nan(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
                for name, dtype in self.types.items()
            )
        )


# Each symbol's downloaded price file, one row per line. ``line_id`` is unique and sets the order.
DAILY_LINES = InputTable(
    "daily_lines", {"line_id": "bigint", "symbol": "string", "line_text": "string"}
)

# Downloaded price files, one row per file. ``file_id`` increases with each download of a symbol.
PRICE_FILES = InputTable(
    "price_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
)

# Typed daily history. The highest ``row_id`` per symbol and date is the latest record.
DAILY_BARS = InputTable(
    "daily_bars",
    {
        "row_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        **double_columns(*PRICES, "adj_close"),
        "volume": "bigint",
        "loaded_at": "timestamp",
    },
)

# Raw CSV responses from the quote service. Rows with the same ``poll_id`` are duplicates.
FEED_POLLS = InputTable(
    "feed_polls",
    {
        "poll_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "response": "string",
    },
)

# Every version of every one-minute bar. ``update_id`` gives the arrival order within a symbol.
MINUTE_BARS = InputTable(
    "minute_bars",
    {
        "update_id": "bigint",
        "symbol": "string",
        "bar_time": "timestamp",
        **double_columns(*PRICES),
        "volume": "bigint",
        "fetched_at": "timestamp",
    },
)

# The trade tape. Rows with the same ``trade_id`` are duplicates; IDs are not chronological.
TRADES = InputTable(
    "trades",
    {
        "trade_id": "bigint",
        "symbol": "string",
        "traded_at": "timestamp",
        "price": "double",
        "shares": "bigint",
        "reported_at": "timestamp",
    },
)

# The deployed price model for each symbol: feature names and coefficients, matched by position.
LINEAR_MODELS = InputTable(
    "linear_models",
    {
        "symbol": "string",
        "features": "array<string>",
        "coefficients": "array<double>",
        "intercept": "double",
    },
)

# Daily closes predicted by external models. The highest ``prediction_id`` for a day is the latest.
DESK_PREDICTIONS = InputTable(
    "desk_predictions",
    {
        "prediction_id": "bigint",
        "model_name": "string",
        "symbol": "string",
        "trade_date": "date",
        "split_name": "string",
        "predicted": "double",
    },
)

# Multi-step forecasts from external models: element h is for the h-th bar after ``origin_date``.
DESK_FORECASTS = InputTable(
    "desk_forecasts",
    {
        "forecast_id": "bigint",
        "symbol": "string",
        "origin_date": "date",
        "horizon": "array<struct<forecast: double, lower_bound: double, upper_bound: double>>",
    },
)
