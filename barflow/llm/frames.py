"""DataFrame helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, expr, get, lit, when


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_bucket_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search in the JVM."""
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})").cast(
        "array<bigint>"
    )
    steps = array(*(lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)))

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
