"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among all sampling rates that meet each source's target size and the per-document copy limit, the
mix uses those with the lowest relative entropy to sampling every document once. They have the form
``min(max_copies, exp(tilt * size))`` with one tilt per source: the Lagrange multiplier of its
constraint in the convex dual. A source's longest documents are thus up- or downsampled the most.

Newton's method solves for all tilts at once. Each iteration is one aggregation over the document
counts per source and size. Documents are never grouped by source, so a source may be of any size,
and their texts are never shuffled. There is no limit on the number of sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barflow.functions.series import Series
from barflow.llm.frames import shuffle_partitions, unique_column_name
from barflow.llm.text import word_count
from barflow.operators.groups import BROADCAST_KEYS, broadcast_if_small
from barflow.operators.long_series import with_row_number
from barflow.sources.scratch import checkpoint, keeps_only_result, checkpoint_to_parquet

# Relative tolerance. Newton's method stops within this fraction of the target or half a token,
# whichever is larger.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: a budget of ``scale`` times the corpus size, split by source ``weights``.

    Weights are either a mapping by source name, where unlisted sources get 0, or a sequence that is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "A recipe needs weights and a scale of 0 or more, and at least 1 copy"
            )


def mix(
    docs: DataFrame, recipe: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Add size, source_size, target, rate and copies columns to ``docs`` (doc_id, source).

    ``size`` is a document's token count and defaults to the word count of ``text``. Null and
    negative sizes become 0. ``copies`` is the rate rounded down or up so that each source is within
    half a document's size of its target. It depends on the rows and the seed, not on partitioning.

    Null sources are treated as one source. A document of size 0 gets one copy unless its source has
    a positive size and a zero target. Duplicate rows are each counted and are rounded together, as
    are rows with a null id and the same size.
    """
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    sized_docs = docs.withColumn("size", size)
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source")
    plan_col = unique_column_name(docs, "plan")
    plans = _build_sampling_plans(
        sized_docs.select("doc_id", join_key.alias("key"), "size"), recipe
    )
    plan_structs = plans.select(struct("*").alias(plan_col))
    plan = col(plan_col)
    is_rounded_up = _rounding_priority(col("rate"), recipe) < plan["last_turn"]
    return (
        sized_docs.join(
            broadcast_if_small(plan_structs), join_key == plan["key"], "left"
        )
        .withColumns({"source_size": plan["source_size"], "target": plan["target"]})
        .withColumn("rate", _sampling_rate(plan["tilt"], recipe))
        .withColumn("copies", (floor("rate") + is_rounded_up.cast("int")).cast("int"))
        .drop(plan_col)
    )


def expand_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a zero-based ``copy_no``."""
    copy_numbers = F.slice(sequence(lit(0), "copies"), 1, col("copies"))
    return mixed_docs.withColumn("copy_no", explode(copy_numbers))


def _sampling_rate(tilt: Column, recipe: MixtureConfig) -> Column:
    capped_rate = least(exp(tilt * col("size")), lit(float(recipe.max_copies)))
    return (
        when(tilt == -math.inf, 0.0).when(col("size") == 0, 1.0).otherwise(capped_rate)
    )


def _rounding_priority(rate: Column, recipe: MixtureConfig) -> Column:
    """Return a document's rounding priority, from 0 to 1. Lower values are rounded up first.

    Uses Pareto order sampling (Rosén, 1997): the probability of a priority below 0.5 equals the
    fractional part of the rate. An integer rate has priority 1 and is never rounded up.
    """
    bits = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "size"), 12)
    uniform = (bits + 0.5) / 2.0**52
    fraction = rate % 1
    return (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + fraction * (1 - uniform))
    )


@keeps_only_result
def _build_sampling_plans(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Compute each source's size, target, tilt and priority cutoff for rounding up."""
    sizes = checkpoint_to_parquet(sizes)
    histogram = checkpoint_to_parquet(sizes.groupBy("key", "size").count())
    sources = histogram.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = checkpoint(_allocate_targets(sources, recipe))
    can_broadcast = targets.count() <= BROADCAST_KEYS

    def join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
        return df.join(broadcast(per_source) if can_broadcast else per_source, "key")

    tilts = _solve_tilts(histogram, targets, recipe, join_on_source)
    rates = join_on_source(sizes, tilts).withColumn(
        "rate", _sampling_rate(col("tilt"), recipe)
    )
    cutoffs = _find_rounding_cutoffs(
        rates.withColumn("turn", _rounding_priority(col("rate"), recipe)),
        join_on_source,
    )
    return tilts.join(cutoffs, "key", "left").fillna(0.0, ["last_turn"])


def _with_weight(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    source = col("key.source")
    if not isinstance(recipe.weights, Mapping):
        name_order = Series((), ("is_unnamed", "key"))
        numbered = with_row_number(
            sources.withColumn("is_unnamed", source.isNull()), name_order
        )
        weight_idx = ((col("row_no") - 1) % len(recipe.weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, recipe.weights)))[weight_idx]
        )
    named_weights = {
        name: float(weight)
        for name, weight in recipe.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    fallback_weight = when(
        source.isNull(), float(recipe.weights.get(None, 0))
    ).otherwise(0.0)
    return sources.withColumn("weight", coalesce(weight_map[source], fallback_weight))


def _allocate_targets(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Allocate target sizes to sources by water-filling.

    The level (size per unit of weight) rises until the excess from capped sources is redistributed.
    Each iteration collects one row of integer totals per distinct weight.
    """
    weighted = checkpoint(_with_weight(sources, recipe))
    weight = col("weight")
    capacity = when(weight > 0, recipe.max_copies * col("source_size")).otherwise(0)

    def compute_next_level(level: float) -> float:
        is_capped = capacity <= weight * level
        totals = weighted.groupBy(weight).agg(
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, capacity).otherwise(0)).alias("spent"),
            count_if(~is_capped).alias("n_open"),
        )
        rows = totals.collect()
        remaining_budget = recipe.scale * sum(row.size for row in rows) - sum(
            row.spent for row in rows
        )
        uncapped_weight = math.fsum(row.weight * row.n_open for row in rows)
        return remaining_budget / uncapped_weight if uncapped_weight else level

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return weighted.select(
        "key", "source_size", least(capacity, weight * level).alias("target")
    )


def _deterministic_sum(terms: Column) -> Column:
    """Sum as decimals so that the result is order-independent and reruns are bit-identical."""
    return F.sum(terms.cast("decimal(38, 9)")).cast("double")


def _solve_tilts(
    histogram: DataFrame,
    targets: DataFrame,
    recipe: MixtureConfig,
    join_on_source: Callable,
) -> DataFrame:
    """Solve the dual by Newton's method, falling back to bisection if a step leaves the bracket."""
    tilt = col("tilt")
    target = col("target")
    size = col("size")
    initial_tilt = (
        when(target >= recipe.max_copies * col("source_size"), math.inf)
        .when(target == 0, -math.inf)
        .otherwise(0.0)
    )
    # Nonzero sizes are at least 1, so the solution lies between 0 and the tilt for unit sizes.
    tilt_bound = log(try_divide(target, "source_size"))
    state = targets.withColumns(
        {
            "tilt": initial_tilt,
            "low": -2 * F.abs(tilt_bound),
            "high": 2 * F.abs(tilt_bound),
        }
    )

    rate = _sampling_rate(tilt, recipe)
    expected_size = col("count") * size * rate
    is_uncapped = (rate < recipe.max_copies) | (tilt == 0)
    derivatives = (
        (_deterministic_sum(expected_size) - target).alias("gradient"),
        _deterministic_sum(when(is_uncapped, expected_size * size)).alias("curvature"),
    )
    gradient = col("gradient")
    has_converged = F.abs(gradient) <= greatest(lit(0.5), _TOLERANCE * target)
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(has_converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    state_cols = state.columns
    for _ in range(_MAX_ITERATIONS):
        evaluated = (
            join_on_source(histogram, state).groupBy(*state_cols).agg(*derivatives)
        )
        state = checkpoint(evaluated.withColumns(updates))
        if not state.filter(~has_converged).count():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_ITERATIONS} steps"
    )


def _find_rounding_cutoffs(docs: DataFrame, join_on_source: Callable) -> DataFrame:
    """Find the rounding priority at which each source reaches its target.

    Priorities are split into range buckets. Per-bucket totals identify the bucket that contains the
    cutoff, so only that bucket has to be sorted.
    """
    n_buckets = 1 << shuffle_partitions(docs).bit_length()
    size = col("size")
    priority = col("turn")
    bucket = col("stretch")
    docs = docs.withColumn("stretch", floor(priority * n_buckets))
    source_window = Window.partitionBy("key")

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum(size).over(source_window.orderBy(order_col)) - size

    allocated_size = F.sum("sure").over(source_window) + sum_preceding_sizes("stretch")
    cutoff_buckets = (
        docs.groupBy("key", "target", "stretch")
        .agg(F.sum(floor("rate") * size).alias("sure"), F.sum(size).alias("size"))
        .withColumn("wanted", col("target") - allocated_size)
        .filter((col("wanted") > 0) & (bucket < n_buckets))
        .groupBy("key")
        .agg(F.max(bucket).alias("crossing"), F.min("wanted").alias("wanted"))
    )
    min_rejected_priority = F.min(when(col("middle") >= col("wanted"), priority))
    return (
        join_on_source(docs, cutoff_buckets)
        .filter(bucket == col("crossing"))
        .groupBy("key", "stretch", "wanted", "turn")
        .agg(F.sum(size).alias("size"))
        .withColumn("middle", sum_preceding_sizes("turn") + size / 2)
        .groupBy("key")
        .agg(
            coalesce(min_rejected_priority, F.max(bucket + 1) / n_buckets).alias(
                "last_turn"
            )
        )
    )
