"""Apply the same expressions to many columns without a separate scan or shuffle per column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    struct,
)

from barflow.functions.numbers import alias_columns
from barflow.operators.groups import Groups

# Maps a column name to named metric expressions for that column.
MetricsBuilder = Callable[[str], dict[str, Column]]


def _metric_structs(columns: Sequence[str], metrics_fn: MetricsBuilder) -> Column:
    return array(
        *(
            struct(lit(name).alias("column_name"), *alias_columns(metrics_fn(name)))
            for name in columns
        )
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    metrics_fn: MetricsBuilder,
) -> DataFrame:
    """Return one row per group and ``column_name``, with the aggregates from ``metrics_fn``."""
    aggregated = df.groupBy(*keys).agg(
        _metric_structs(columns, metrics_fn).alias("_entries")
    )
    return aggregated.select(*keys, inline_outer("_entries"))


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    metrics_fn: MetricsBuilder,
) -> DataFrame:
    """Return one row per input row and ``column_name``, with ``id_cols`` and the metrics."""
    return df.select(*id_cols, inline(_metric_structs(columns, metrics_fn)))


def join_summary(
    df: DataFrame, groups: Groups, columns: Sequence[str], summary: DataFrame
) -> DataFrame:
    """Join a ``summarize``-style table to ``df`` by group, for access with ``summary_metric``.

    The summary is first pivoted to one row per group, so each input row is joined only once.
    """
    metric_cols = [
        name for name in summary.columns if name not in (*groups.keys, "column_name")
    ]
    entries = collect_list(struct("column_name", struct(*metric_cols)))
    metric_maps = summary.groupBy(*groups.keys).agg(
        map_from_entries(entries).alias("figures")
    )
    pivot_exprs = (f"figures['{name}'] AS `_own_{name}`" for name in columns)
    pivoted = metric_maps.selectExpr(*groups.keys, *pivot_exprs)
    if groups.keys:
        return groups.join(df, pivoted)
    global_summary = pivoted.select(struct(*pivoted.columns)).scalar()
    return df.withColumn("_packed", global_summary).select(*df.columns, "_packed.*")


def summary_metric(name: str, metric: str) -> Column:
    """Return a column's group metric added by ``join_summary``; null if the summary lacks it."""
    return col(f"`_own_{name}`.{metric}")
