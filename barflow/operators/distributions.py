"""Histograms and Gaussian kernel density estimates for multiple columns and groups at once."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barflow.functions.numbers import EPSILON
from barflow.operators.groups import Groups
from barflow.operators.per_column import (
    join_summary,
    summary_metric,
    unpivot_columns,
    summarize,
)
from barflow.sources.scratch import checkpoint

CURVE_POINTS = 200

# This batch size keeps the value-to-grid distance matrix within the CPU cache.
_VALUE_BATCH_SIZE = 256

# Below this exponent a double underflows, and the exponential function gets many times slower.
_MIN_EXPONENT = -700


def _compute_distribution_stats(
    df: DataFrame, groups: Groups, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, range, bins and kernel bandwidth per group and non-empty column.

    The number of bins follows Sturges' rule and the bandwidth follows Scott's rule.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {
            "n": count(value),
            "lowest": F.min(value),
            "extent": F.max(value) - F.min(value),
            "std": stddev_samp(value),
        }

    n, value_range = col("n"), col("extent")
    # ceil(log2(n)) is the bit length of n - 1; Spark's logarithm is inexact at some powers of 2.
    n_bins = when(value_range > 0, length(F.bin(n - 1)) + 1).otherwise(1)
    derived_stats = {
        "n_bins": n_bins,
        "width": value_range / n_bins,
        "bandwidth": col("std") * F.pow(n, -0.2),
    }
    stats = summarize(df, groups.keys, columns, build_metrics).where(n > 0)
    return checkpoint(stats.withColumns(derived_stats))


def histogram(df: DataFrame, groups: Groups, columns: Sequence[str]) -> DataFrame:
    """Count values in equal-width bins per group and column, including empty bins.

    The last bin includes the maximum. A constant column produces a single bin of width 0.
    """
    return _bin_counts(
        df, groups, columns, _compute_distribution_stats(df, groups, columns)
    )


def density_curve(
    df: DataFrame, groups: Groups, columns: Sequence[str], n_points: int = CURVE_POINTS
) -> DataFrame:
    """Estimate the density on a uniform min-to-max grid per group and non-constant column."""
    grid = {
        "start": col("lowest"),
        "spacing": col("extent") / (n_points - 1),
        "n_points": lit(n_points),
    }
    return _estimate_densities(
        df,
        groups,
        columns,
        _compute_distribution_stats(df, groups, columns).withColumns(grid),
    )


def histogram_with_density(
    df: DataFrame, groups: Groups, columns: Sequence[str]
) -> DataFrame:
    """Return ``histogram`` with the density at each bin midpoint, null if all values are equal."""
    stats = _compute_distribution_stats(df, groups, columns)
    grid = {
        "start": col("lowest") + col("width") / 2,
        "spacing": col("width"),
        "n_points": col("n_bins"),
    }
    densities = _estimate_densities(df, groups, columns, stats.withColumns(grid))
    bin_densities = densities.withColumnRenamed("point_no", "bin_no").drop("x")
    join_keys = [*groups.keys, "column_name", "bin_no"]
    return _bin_counts(df, groups, columns, stats).join(
        bin_densities, join_keys, "left"
    )


def _bin_counts(
    df: DataFrame, groups: Groups, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    def assign_bin(name: str) -> dict[str, Column]:
        offset = try_divide(
            col(name) - summary_metric(name, "lowest"), summary_metric(name, "width")
        )
        bin_no = least(
            floor(offset + EPSILON).cast("int"), summary_metric(name, "n_bins") - 1
        )
        return {"bin_no": when(col(name).isNotNull(), bin_no)}

    join_keys = [*groups.keys, "column_name", "bin_no"]
    bin_specs = stats.select(*groups.keys, "column_name", "lowest", "width", "n_bins")
    binned = unpivot_columns(
        join_summary(df, groups, columns, bin_specs), groups.keys, columns, assign_bin
    )
    bins = bin_specs.withColumn("bin_no", explode(sequence(lit(0), col("n_bins") - 1)))
    bin_low = col("lowest") + col("bin_no") * col("width")
    return bins.join(binned.groupBy(*join_keys).count(), join_keys, "left").select(
        *join_keys,
        bin_low.alias("bin_low"),
        (bin_low + col("width")).alias("bin_high"),
        coalesce("count", lit(0)).alias("n_values"),
    )


def _kernel_sum(values: np.ndarray, curve: tuple) -> np.ndarray:
    start, spacing, n_points, bandwidth = curve
    grid = start + np.arange(n_points) * spacing
    total = np.zeros(n_points)
    for offset in range(0, len(values), _VALUE_BATCH_SIZE):
        exponents = np.subtract.outer(values[offset : offset + _VALUE_BATCH_SIZE], grid)
        exponents *= exponents
        exponents *= -0.5 / bandwidth**2
        total += np.exp(exponents.clip(_MIN_EXPONENT, 0, exponents), exponents).sum(
            axis=0
        )
    return total


def _kernel_sums(blocks: pd.Series, curves: pd.DataFrame) -> pd.Series:
    return pd.Series(list(map(_kernel_sum, blocks, curves.itertuples(index=False))))


def _estimate_densities(
    df: DataFrame, groups: Groups, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Compute partial kernel sums per salt bucket in NumPy, then aggregate them in Spark."""
    n, bandwidth = col("n"), col("bandwidth")
    curves = stats.where((col("extent") > 0) & (bandwidth > 0))
    value_lists = (
        collect_list(col(name).cast("double")).alias(name) for name in columns
    )
    buckets = groups.with_share(df).groupBy(*groups.keys, "_share").agg(*value_lists)
    curve_cols = ("start", "spacing", "n_points", "bandwidth")

    def build_block(name: str) -> dict[str, Column]:
        return {
            "values": col(name),
            **{metric: summary_metric(name, metric) for metric in ("n", *curve_cols)},
        }

    blocks = unpivot_columns(
        join_summary(buckets, groups, columns, curves),
        groups.keys,
        columns,
        build_block,
    )
    partial_sums = pandas_udf(_kernel_sums, "array<double>")(
        "values", struct(*curve_cols)
    )
    points = blocks.dropna(subset="n").select(
        *groups.keys,
        "column_name",
        "n",
        *curve_cols,
        posexplode(partial_sums).alias("point_no", "mass"),
    )
    return points.groupBy(*groups.keys, "column_name", "point_no").agg(
        F.max(col("start") + col("point_no") * col("spacing")).alias("x"),
        F.sum(col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )
