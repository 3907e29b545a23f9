"""Size-balanced sharding that never splits a group, using minimax contiguous partitioning.

Groups are ordered by hash. A binary search finds the smallest capacity at which a greedy pass fits
all groups into the available shards, and that pass's split points become the shard boundaries.

Individual groups are never collected to the driver. The search runs on the total sizes of hash
ranges and assumes a multi-group range can be split anywhere, which can only underestimate the
capacity. Ranges containing a split point are re-aggregated at finer granularity until every split
falls between two groups. The capacity is then both a lower bound and feasible, so it is optimal.
The search holds a few thousand totals per shard regardless of corpus size, so it scales to about
1,000 shards.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barflow.llm.frames import (
    range_bucket_index,
    shuffle_partitions,
    unique_column_name,
)
from barflow.operators.groups import broadcast_if_small
from barflow.sources.scratch import (
    checkpoint_to_parquet,
    working_data,
    new_working_folder,
)

# Each refinement splits a range into about 2 ** FAN_BITS subranges, with at most one range per cut.
FAN_BITS = 10
_KEY_BITS = 62


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    size: int


@dataclass(frozen=True)
class _Line:
    """Sorted key ranges with cumulative sizes: range i spans ``edges[i]`` to ``edges[i + 1]``."""

    ranges: list[_KeyRange]
    edges: list[int]

    @classmethod
    def of(cls, ranges: set[_KeyRange]) -> "_Line":
        sorted_ranges = sorted(ranges)
        return cls(sorted_ranges, [0, *accumulate(r.size for r in sorted_ranges)])

    def range_at(self, position: int) -> int:
        return bisect_right(self.edges, position) - 1

    def greedy_cuts(self, capacity: int, n_shards: int) -> list[int] | None:
        """Fill shards greedily and return the split points, or None if the data does not fit."""
        cuts, position = [], 0
        while position + capacity < self.edges[-1]:
            if len(cuts) == n_shards - 1:
                return None
            position += capacity
            range_idx = self.range_at(position)
            if self.ranges[range_idx].first_key == self.ranges[range_idx].last_key:
                position = self.edges[range_idx]
            cuts.append(position)
        return cuts

    def minimax_cuts(self, n_shards: int) -> list[int]:
        """Return the greedy split points at the smallest feasible capacity."""

        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, n_shards) is not None

        return self.greedy_cuts(
            bisect_left(range(self.edges[-1]), True, key=is_feasible), n_shards
        )

    def first_keys(self, cuts: list[int], n_shards: int) -> list[int]:
        """Return the start key of every shard after the first.

        While shards remain unused, the largest splittable shard is divided in two.
        """
        starts = [0, *map(self.range_at, cuts), len(self.ranges)]
        while len(starts) <= min(n_shards, len(self.ranges)):
            splittable = ((a, b) for a, b in pairwise(starts) if b - a > 1)
            a, b = max(
                splittable,
                key=lambda shard: self.edges[shard[1]] - self.edges[shard[0]],
            )
            middle = bisect_left(
                self.edges, (self.edges[a] + self.edges[b]) // 2, a + 1, b - 1
            )
            starts = sorted([*starts, middle])
        return [self.ranges[start].first_key for start in starts[1:-1]]


def group_key(group: Column | str) -> Column:
    """Return the hash key used to range-partition groups into shards."""
    return shiftrightunsigned(xxhash64(group), 64 - _KEY_BITS)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Add ``size`` and contiguous, zero-based ``shard`` and ``slot`` columns to ``docs`` (doc_id).

    Rows with the same ``group``, including null, share a shard. ``size`` defaults to the UTF-8 byte
    length of ``text`` plus one for a separator, and is always at least 1. Shards are empty only if
    there are fewer groups than shards. Slots are ordered by a hash of id and group, which spreads
    copies of a text across their shard; duplicate rows get adjacent slots. Null ids are allowed.

    Rows are shuffled once, without skew even for large groups. To store the shards, write the
    result partitioned by ``shard``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (
        octet_length("text").cast("bigint") + 1 if size is None else size.cast("bigint")
    )
    key_col = unique_column_name(docs, "key")
    offset_col = unique_column_name(docs, "offset")
    keyed_docs = docs.withColumns(
        {"size": greatest(size, lit(1)), key_col: group_key(group)}
    )

    # Bucket each shard by sort key range so that slot numbering can run across many tasks.
    sort_key = xxhash64("doc_id", key_col)
    bucket = shiftright(
        sort_key, 63 - (2 * shuffle_partitions(docs) // n_shards).bit_length()
    )
    offsets_dir = new_working_folder(docs.sparkSession, "table")
    with working_data():
        doc_sizes = checkpoint_to_parquet(keyed_docs.select("doc_id", key_col, "size"))
        boundaries = _compute_shard_boundaries(
            doc_sizes.select(col(key_col).alias("key"), "size"), n_shards
        )
        shard = range_bucket_index(col(key_col), boundaries)
        bucket_counts = doc_sizes.groupBy(
            shard.alias("shard"), bucket.alias("lane")
        ).count()
        running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
        first_slots = bucket_counts.withColumn(
            "first_slot", running_count - col("count")
        )
        offsets = checkpoint_to_parquet(
            first_slots.select(struct("*").alias(offset_col)), offsets_dir
        )

    join_condition = (col("shard") == col(offset_col)["shard"]) & (
        bucket == col(offset_col)["lane"]
    )
    row_number = F.row_number().over(
        Window.partitionBy(offset_col).orderBy(sort_key, "doc_id", key_col)
    )
    return (
        keyed_docs.withColumn("shard", shard)
        .join(broadcast_if_small(offsets), join_condition, "left")
        .withColumn("slot", col(offset_col)["first_slot"] + row_number - 1)
        .drop(key_col, offset_col)
    )


def _compute_shard_boundaries(sizes: DataFrame, n_shards: int) -> list[int]:
    ranges, to_refine = set(), {_KeyRange(0, (1 << _KEY_BITS) - 1, 0)}
    while to_refine:
        ranges = (ranges - to_refine) | _refine_ranges(sizes, sorted(to_refine))
        layout = _Line.of(ranges)
        cuts = layout.minimax_cuts(n_shards)
        to_refine = {
            layout.ranges[layout.range_at(cut)]
            for cut in set(cuts).difference(layout.edges)
        }
        if len(ranges) < n_shards:
            to_refine = {r for r in ranges if r.first_key < r.last_key}
    return layout.first_keys(cuts, n_shards)


def _refine_ranges(sizes: DataFrame, ranges: list[_KeyRange]) -> set[_KeyRange]:
    """Split ranges into subranges bounded by their min and max keys, in a single aggregation."""
    bounds = [bound for r in ranges for bound in (r.first_key, r.last_key + 1)]
    max_width = max(r.last_key - r.first_key for r in ranges)
    subranges = (
        sizes.withColumn("passed", range_bucket_index(col("key"), bounds))
        .filter("passed % 2 = 1")
        .groupBy("passed", shiftright("key", max(max_width.bit_length() - FAN_BITS, 0)))
        .agg(F.min("key"), F.max("key"), F.sum("size"))
    )
    return {_KeyRange(*row[2:]) for row in subranges.collect()}
