"""Arithmetic that returns null for undefined results instead of failing under ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nanvl, stddev_samp, try_divide, when

# Differences smaller than this are treated as floating-point error.
EPSILON = 1e-9


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it in sums."""
    return nanvl(value, lit(None))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null when ``total`` is 0."""
    return try_divide(100.0 * part, total)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null when ``old`` is 0."""
    return percent_of(new.cast("double") - old, old)


def zero_if_negligible(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0, preserving nulls."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_non_constant(value: Column) -> Column:
    """Return an aggregate that checks whether the non-null values differ.

    Compares min and max because a variance merged across partitions can be slightly above 0
    even for a constant column.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation aggregate, exactly 0 for two or more equal values."""
    return when(is_non_constant(value), stddev_samp(value)).when(count(value) > 1, 0.0)
