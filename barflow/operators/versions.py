"""Deduplicate versioned records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full row with the highest ``version_col`` for each key, preserving its nulls.

    Rows with the same key and version must be exact duplicates. This uses an aggregation rather
    than a window, so each task pre-aggregates its rows before the shuffle, even for skewed keys.
    One ``max_by`` per column keeps it a hash aggregate and allows column pruning in the scan.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    latest_exprs = (
        expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`") for name in value_cols
    )
    return df.groupBy(*keys).agg(*latest_exprs, F.max(version_col).alias(version_col))
