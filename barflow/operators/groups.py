"""Detect skewed groups that are too large for one task, and distribute them by salting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barflow.sources.scratch import checkpoint

# Groups with more rows than this are skewed and split across tasks. The config key overrides it.
DEFAULT_ROWS_PER_TASK = 50_000
TASK_ROWS_CONF_KEY = "spark.barflow.taskRows"

# Maximum number of skewed keys to broadcast; larger key sets use a shuffle join.
BROADCAST_KEYS = 500_000

# Target rows per partition when running window functions over many groups.
PARTITION_ROWS = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process."""
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_each: int | None = None
) -> int:
    """Return a partition count that uses every core, with up to about ``rows_each`` rows each.

    Spark sizes partitions by compressed bytes, which is a poor estimate of processing cost. The
    result never equals ``spark.sql.shuffle.partitions``, since Spark would then coalesce them.
    """
    min_partitions = math.ceil(n_rows / (rows_each or PARTITION_ROWS))
    partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return partitions + (
        partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow stored or cached table and broadcast it if small; otherwise joins shuffle."""
    return broadcast(lookup_df) if lookup_df.count() <= BROADCAST_KEYS else lookup_df


def with_lookup_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join to avoid sorting."""
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= BROADCAST_KEYS else "shuffle_hash"
    )


@dataclass(frozen=True)
class Groups:
    """Grouping keys and skew statistics for a table. With no keys, the table is a single group.

    ``Groups(keys)`` assumes no skew, for example when the calendar bounds the group size.
    ``Groups.measure`` detects skew from the data. ``heavy`` then holds the skewed keys and their
    salt bucket counts (``_shares``), or None if no key is skewed.
    """

    keys: tuple[str, ...]
    task_rows: int = DEFAULT_ROWS_PER_TASK
    heavy: DataFrame | None = None
    n_heavy: int = 0
    largest: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], task_rows: int | None = None
    ) -> "Groups":
        """Count rows per group in one pre-aggregated pass over just the key columns.

        Groups with more than ``task_rows`` rows are skewed. It defaults to the session config.
        """
        return cls.from_sizes(df.groupBy(*keys).count(), keys, task_rows)

    @classmethod
    def from_sizes(
        cls, sizes: DataFrame, keys: Sequence[str], task_rows: int | None = None
    ) -> "Groups":
        """Detect skewed groups from a table with a precomputed ``count`` per group."""
        task_rows = task_rows or rows_per_task(sizes.sparkSession)
        skewed_sizes = checkpoint(
            sizes.filter(col("count") > task_rows).select(*keys, "count")
        )
        n_skewed, max_size = skewed_sizes.agg(count("*"), F.max("count")).first()
        if not n_skewed:
            return cls(tuple(keys), task_rows)
        skewed_keys = skewed_sizes.select(
            *keys, ceil(col("count") / task_rows).alias("_shares")
        )
        return cls(tuple(keys), task_rows, skewed_keys, n_skewed, max_size)

    def broadcast_if_few(self, lookup_df: DataFrame) -> DataFrame:
        """Broadcast a narrow table of about one row per skewed group, if there are few enough."""
        return broadcast(lookup_df) if self.n_heavy <= BROADCAST_KEYS else lookup_df

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.broadcast_if_few(self.heavy), list(self.keys), how)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of non-skewed groups and the rows of skewed groups."""
        if self.heavy is None:
            return df, df.limit(0)
        if not self.keys:
            return df.limit(0), df
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def _with_share_count(self, df: DataFrame) -> DataFrame:
        if self.heavy is not None and self.keys:
            return self._match(df, "left").fillna(1, ["_shares"])
        return df.withColumn("_shares", lit(self.largest // self.task_rows + 1))

    def with_share(self, df: DataFrame) -> DataFrame:
        """Add ``_share``, a salt that splits each group into buckets small enough for one task.

        The salt is a hash of the whole row, so it is deterministic across task retries. ``df``
        should include a row id, otherwise identical rows land in the same bucket.
        """
        if self.heavy is None:
            return df.withColumn("_share", lit(0))
        salt = pmod(xxhash64(*df.columns), "_shares").alias("_share")
        return self._with_share_count(df).select(*df.columns, salt)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` (one row per group), salting the skewed keys."""
        if self.heavy is None:
            return df.join(lookup_df, list(self.keys), how)
        all_salts = explode(sequence(lit(0), col("_shares") - 1)).alias("_share")
        replicated = self._with_share_count(lookup_df).select(
            *lookup_df.columns, all_salts
        )
        salted = df if "_share" in df.columns else self.with_share(df)
        return salted.join(replicated, [*self.keys, "_share"], how).drop("_share")
