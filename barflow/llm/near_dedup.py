"""Near-duplicate detection using b-bit MinHash, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. LSH band keys assign the sets to buckets. Only documents with enough shared buckets become
   candidates. Their texts are fetched once, without shuffling the other texts if the candidate ids
   are few enough to broadcast.
3. Each candidate is compared with one leader: the document that is most often the smallest id in
   its buckets. This resolves a cluster of mutually similar texts in linear time, whatever its size.
4. In buckets that still contain several connected components, every document outside the largest
   is compared with all other members. Bucket sizes are not capped, and a candidate pair is skipped
   only if it is already connected.

Comparisons run in tiles of bounded size: first on the b-bit signatures, then on the full sets. A
tile emits only the edges that merge two components, not every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    mode,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barflow.llm.components import EDGE_SCHEMA, connected_components
from barflow.llm.frames import shuffle_partitions, unique_column_name
from barflow.llm.minhash import MinHash
from barflow.operators.groups import Groups, with_lookup_join_hint, broadcast_if_small
from barflow.sources.scratch import keeps_only_result, checkpoint_to_parquet

# A document's weight is its shingle count plus a fixed overhead. TILE_WEIGHTS bounds the weight of
# one side of a tile: smaller tiles replicate too many texts, and larger ones strain task memory.
DOCUMENT_WEIGHT = 256
TILE_WEIGHTS = (1 << 16, 1 << 20)


@keeps_only_result
def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is marked ``kept``. Null texts and texts with no words are never matched. Neither are
    rows with a null id, which are kept with a null component. Duplicate rows get the same result.
    If an id has several different texts, each row is assigned by its own text, and components that
    share it as their smallest id are merged.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketched = docs.select("doc_id", minhash.sketch("text").alias("sketch"))
    sketches = checkpoint_to_parquet(sketched.select("doc_id", "sketch.*"))
    is_comparable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    unique_sketches = checkpoint_to_parquet(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(
            count("*").alias("count"),
            F.min("doc_id").alias("doc_id"),
            *(any_value(name).alias(name) for name in ("n_shingles", "bands", "bits")),
        )
    )

    candidates = checkpoint_to_parquet(_find_candidates(unique_sketches, minhash))
    candidate_signatures = broadcast_if_small(candidates.select("doc_id", "bits"))
    texts = checkpoint_to_parquet(docs.join(candidate_signatures, "doc_id").distinct())
    leader_components = connected_components(
        _build_leader_edges(candidates, texts, minhash)
    )
    bucket_edges = _build_bucket_edges(
        _with_component(candidates, leader_components), texts, minhash
    )
    assignments = _with_component(
        unique_sketches,
        connected_components(leader_components.unionByName(bucket_edges)),
    )

    grouped = Groups.from_sizes(unique_sketches, ["digest"]).join(
        sketches.filter(is_comparable).select("digest", "doc_id", "n_shingles"),
        assignments.select("digest", col("component").alias("component_id")),
    )
    singletons = sketches.filter(~is_comparable).withColumn(
        "component_id", col("doc_id")
    )
    columns = ("doc_id", "n_shingles", "component_id")
    all_docs = grouped.select(*columns).unionByName(singletons.select(*columns))
    return all_docs.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group and all rows with a null id, preserving all columns.

    Rows are first deduplicated by id, keeping the row with the smallest hash. Null texts and texts
    with no words are kept. The anti join does not sort the texts, and does not shuffle them either
    if the ids to drop are few enough to broadcast.
    """
    has_id = col("doc_id").isNotNull()
    dropped_id_col = unique_column_name(docs, "dropped_id")
    unique_docs = _deduplicate_by_id(docs.filter(has_id))
    dropped_ids = (
        near_duplicate_groups(unique_docs, minhash).filter("NOT kept").select("doc_id")
    )
    is_dropped = col("doc_id") == col(dropped_id_col)
    deduped_docs = unique_docs.join(
        with_lookup_join_hint(dropped_ids.toDF(dropped_id_col)), is_dropped, "left_anti"
    )
    return docs.filter(~has_id).unionByName(deduped_docs)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are counted first so that only duplicates are aggregated."""
    id_groups = Groups.measure(docs, ["doc_id"], task_rows=1)
    if id_groups.heavy is None:
        return docs
    unique_docs, duplicate_docs = id_groups.split(docs)
    min_hash_row = min_by(struct("*"), xxhash64(struct("*").cast("string"))).alias(
        "document"
    )
    return unique_docs.union(
        duplicate_docs.groupBy("doc_id").agg(min_hash_row).select("document.*")
    )


def _find_candidates(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the documents that may have a near duplicate, with their ``buckets`` and ``leader``.

    A bucket is keyed by its smallest id. This collapses the many bands that a cluster shares into
    a few buckets, so its texts are shuffled a few times instead of once per band.
    """
    doc_bands = sketches.select("doc_id", explode("bands").alias("band"))
    shared_bands = checkpoint_to_parquet(
        doc_bands.groupBy("band")
        .agg(count("*").alias("count"), F.min("doc_id").alias("bucket"))
        .filter("count > 1")
    )
    doc_buckets = (
        Groups.from_sizes(shared_bands, ["band"])
        .join(doc_bands, shared_bands)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "bucket"))).alias("by_size"),
            mode(nullif("bucket", "doc_id"), deterministic=True).alias("leader"),
        )
    )
    # Prefix filtering: a pair that shares n buckets is still found if each document skips its
    # n - 1 largest. This keeps most documents out of the huge buckets caused by boilerplate text.
    prefix_length = size("by_size") - (minhash.bands_needed - 1)
    return (
        doc_buckets.filter(prefix_length > 0)
        .join(sketches, "doc_id")
        .select(
            "doc_id",
            "bits",
            "leader",
            (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
            array_distinct(F.slice("by_size.bucket", 1, prefix_length)).alias(
                "buckets"
            ),
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _build_leader_edges(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    followers = candidates.select(
        col("leader").alias("bucket"), "doc_id", "weight"
    ).dropna()
    buckets = checkpoint_to_parquet(
        followers.groupBy("bucket")
        .agg(count("*").alias("count"), F.sum("weight").alias("total"))
        .withColumn("pivots", lit(1))
    )
    leaders = buckets.select("bucket", col("bucket").alias("doc_id"))
    members = (
        followers.drop("weight")
        .unionByName(leaders)
        .withColumn("component", col("doc_id"))
    )
    return _build_similarity_edges(
        members, buckets, col("doc_id") == col("bucket"), texts, minhash
    )


def _build_bucket_edges(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    members = candidates.withColumn("bucket", explode("buckets"))
    buckets = checkpoint_to_parquet(
        members.groupBy("bucket", "component")
        .agg(count("*").alias("count"), F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.sum("weight").alias("total"),
            (F.sum("weight") - F.max("weight")).alias("pivots"),
            max_by("component", "weight").alias("largest"),
        )
        .filter("pivots > 0")
    )
    is_pivot = col("component") != col("largest")
    members = members.select("bucket", "doc_id", "component")
    return _build_similarity_edges(members, buckets, is_pivot, texts, minhash)


def _build_similarity_edges(
    members: DataFrame,
    buckets: DataFrame,
    is_pivot: Column,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Compare each bucket's pivots with all its members and return edges between matching components.

    ``buckets`` holds the combined weight of each bucket's members (``total``) and ``pivots``. Each
    bucket is partitioned into a grid of tiles. Every member is replicated down one column, and a
    pivot also across one row, so every pivot shares a tile with every member.
    """
    total_weight = buckets.agg(F.sum("total")).first()[0] or 0
    side_weight = int(
        np.clip(total_weight // (2 * shuffle_partitions(members)), *TILE_WEIGHTS)
    )
    n_rows = ceil(col("pivots") / side_weight)
    n_columns = ceil(col("total") / side_weight)
    row = pmod(F.hash("doc_id"), n_rows)
    column = pmod(xxhash64("doc_id"), n_columns)
    column_cells = sequence(column, n_rows * n_columns - 1, n_columns)
    row_cells = sequence(row * n_columns, (row + 1) * n_columns - 1)
    cells = when(is_pivot, array_union(row_cells, column_cells)).otherwise(column_cells)
    tile_assignments = (
        Groups.from_sizes(buckets, ["bucket"])
        .join(members, buckets)
        .withColumn("cell", explode(cells))
        .select(
            "doc_id",
            "component",
            xxhash64("bucket", "cell").alias("tile"),
            (is_pivot & (floor(col("cell") / n_columns) == row)).alias("is_pivot"),
        )
    )
    return (
        tile_assignments.join(
            texts.withColumn("text", make_valid_utf8("text")), "doc_id"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(partial(_compare_tiles, minhash), EDGE_SCHEMA)
    )


def _compare_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = set()
    for _, chunks in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        edges.update(
            _find_spanning_edges(
                minhash, pa.concat_batches([chunk for _, chunk in chunks])
            )
        )
    endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
    yield pa.record_batch({"node": endpoints[:, 0], "component": endpoints[:, 1]})


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
        ):
            yield tiles[start], batch[start:end]


def _find_spanning_edges(
    minhash: MinHash, tile: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    components = tile["component"].to_numpy().copy()
    bits = tile["bits"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    pending, shingle_sets = np.ones(len(tile), bool), None
    for pivot in np.flatnonzero(tile["is_pivot"]):
        pending[pivot] = False
        candidates = np.flatnonzero(pending & (components != components[pivot]))
        candidates = candidates[
            minhash.estimates(bits[pivot], bits[candidates]) >= minhash.lowest_estimate
        ]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or minhash.sets(tile["text"].cast(pa.string()))
        matches = candidates[
            minhash.are_alike(
                shingle_sets[pivot], [shingle_sets[i] for i in candidates.tolist()]
            )
        ]
        for component in set(components[matches]):
            yield component, components[pivot]
            components[components == component] = components[pivot]
