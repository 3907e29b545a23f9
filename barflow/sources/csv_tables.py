"""Read and write CSV folders with a header, using options that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import DAILY_INDICATORS, DAILY_VALUES
from barflow.sources.tables import to_ddl, double_columns, require_columns

# Schemas of the two intermediate tables passed between the offline jobs.
CLEANED_TYPES = {
    "line_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    **double_columns(*DAILY_VALUES),
}
FEATURE_TYPES = {
    "symbol": "string",
    "trade_date": "date",
    **double_columns(*DAILY_VALUES, *DAILY_INDICATORS),
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder. Each task writes its own file."""
    df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match ``types``."""
    # With a null marker that never occurs, an unquoted empty field is null and a quoted one is "".
    return spark.read.csv(
        path,
        to_ddl(types),
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
        **_CSV_OPTIONS
    )


def check_csv_header(spark: SparkSession, path: str, types: dict[str, str]) -> None:
    """Fail fast if the CSV header is missing any column in ``types``."""
    require_columns(spark.read.csv(path, **_CSV_OPTIONS).columns, types, path)
