"""Window functions over skewed series that are too long for one task.

A skewed series gets distributed row numbers and is split into equal-sized chunks, and windows then
run per chunk. Boundaries follow row counts rather than time, so chunk sizes hold for any burst of
rows, even at a single timestamp. Series that fit in one task skip this and form a single chunk 0.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from barflow.functions.series import Series
from barflow.operators.groups import Groups, estimate_num_partitions
from barflow.sources.scratch import checkpoint


@dataclass(frozen=True)
class Pieces:
    """Chunked ``rows`` with a ``_piece`` chunk index, and a ``series`` partitioned by chunk.

    Every chunk after a series' first starts with copies of the preceding ``history`` rows.
    ``long_rows`` holds the rows of the skewed series with their ``row_no``, or None without skew.
    """

    rows: DataFrame
    series: Series
    piece_rows: int
    history: int
    long_rows: DataFrame | None

    def row_no(self) -> Column:
        """Return the 1-based row number within the full series."""
        offset = greatest(col("_piece") * self.piece_rows - self.history, lit(0))
        return offset + self.series.row_no()

    def apply(self, window_fn: Callable[[DataFrame, Series], DataFrame]) -> DataFrame:
        """Add ``row_no``, run ``window_fn`` (lookback up to ``history``) and drop overlap rows."""
        result = window_fn(self.rows.withColumn("row_no", self.row_no()), self.series)
        return result.filter(col("row_no") > col("_piece") * self.piece_rows).drop(
            "_piece"
        )


def split_skewed_series(
    df: DataFrame,
    series: Series,
    groups: Groups,
    history: int = 0,
    distinct: bool = False,
) -> Pieces:
    """Split the skewed series in ``groups`` into chunks and repartition all rows by chunk.

    A window sort holds all the rows of its task, so the partition count scales with the table to
    keep task size bounded. With ``distinct``, rows are deduplicated without an extra shuffle.
    """
    partitions = estimate_num_partitions(df.sparkSession, df.count())
    # Cap the chunk count at the chunk size, so that a series' list of chunks also fits in one task.
    chunk_size = max(groups.task_rows, math.isqrt(groups.largest), history)
    non_skewed, skewed = groups.split(df)
    chunks = non_skewed.withColumn("_piece", lit(0).cast("bigint"))
    numbered = None
    if groups.heavy is not None:
        row_no = col("row_no")
        next_chunk = col("_piece") + 1
        numbered = number_skewed_rows(
            skewed, series, groups, partitions=partitions, distinct=distinct
        )
        numbered = numbered.withColumn("_piece", floor((row_no - 1) / chunk_size))
        is_overlap = row_no > next_chunk * chunk_size - history
        chunk_ids = when(is_overlap, array("_piece", next_chunk)).otherwise(
            array("_piece")
        )
        chunks = chunks.unionByName(
            numbered.withColumn("_piece", explode(chunk_ids)).drop("row_no")
        )
        series = series.split_by("_piece")
    chunks = chunks.repartition(partitions, *series.keys)
    return Pieces(
        chunks.distinct() if distinct else chunks, series, chunk_size, history, numbered
    )


def with_row_number(df: DataFrame, series: Series) -> DataFrame:
    """Add ``row_no``, the 1-based row number within a series of any length."""
    chunks = split_skewed_series(df, series, Groups.measure(df, series.keys))
    return chunks.apply(lambda numbered, _: numbered)


def number_skewed_rows(
    df: DataFrame,
    series: Series,
    groups: Groups,
    ties: Sequence[str] = (),
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``row_no`` by numbering each range partition and offsetting by the preceding counts.

    ``ties`` are tie-breaker columns for the series order. They are not sampled, so may be wide.
    If ``partitions`` is not set, Spark sizes the partitions by bytes. With ``distinct``, rows are
    deduplicated before numbering.
    """
    partitioned = df.repartitionByRange(
        *([partitions] if partitions else []), *series.row_key
    )
    rows_to_number = partitioned.distinct() if distinct else partitioned
    sorted_df = rows_to_number.sortWithinPartitions(*series.row_key, *ties)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    indexed = checkpoint(sorted_df.withColumns(id_cols))
    ranges = Series(series.keys, ("_range",))
    range_stats = indexed.groupBy(*ranges.row_key).agg(
        count("*").alias("n"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("n").over(ranges.so_far()) - col("n")
    offset = (preceding_count + 1 - col("first")).alias("_shift")
    # One row per skewed series, plus one for each range boundary that falls inside a series.
    offsets = groups.broadcast_if_few(range_stats.select(*ranges.row_key, offset))
    row_no = (col("_serial") + col("_shift")).alias("row_no")
    return indexed.join(offsets, list(ranges.row_key)).select(*df.columns, row_no)
