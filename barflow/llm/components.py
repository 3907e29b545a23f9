"""Connected components by contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each node points to its smallest neighbour, the resulting trees are flattened by pointer jumping,
and the edges between different trees form the next, smaller graph. Two such rounds at least halve
the node count. Once the remaining edge count fits in one task, that task finishes the contraction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from barflow.operators.groups import Groups, rows_per_task
from barflow.sources.scratch import keeps_only_result, checkpoint_to_parquet

EDGE_SCHEMA = "node bigint, component bigint"


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its ``component``.

    That smallest id has no row of its own, so the result is itself a minimal edge list with the
    same components. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "component"
    )
    edges_df = checkpoint_to_parquet(
        links.select(*endpoints).filter("node > component")
    )
    if edges_df.count() <= rows_per_task(links.sparkSession):
        return edges_df.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)

    forest_df = _compress_paths(
        edges_df.groupBy("node").agg(F.min("component").alias("component"))
    )
    contracted_df = _remap_ids(
        checkpoint_to_parquet(_remap_ids(edges_df, "node", forest_df)),
        "component",
        forest_df,
    )
    components_df = connected_components(
        contracted_df.filter("node != component").distinct()
    )
    return _remap_ids(forest_df, "component", components_df).unionByName(components_df)


def _remap_ids(df: DataFrame, id_col: str, pointers: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with their targets in ``pointers``, salting skewed keys."""
    joined_df = Groups.measure(df, [id_col]).join(
        df, pointers.toDF(id_col, "target"), "left"
    )
    return joined_df.withColumn(id_col, coalesce("target", id_col)).select(*df.columns)


@keeps_only_result
def _compress_paths(pointers: DataFrame) -> DataFrame:
    pointers = checkpoint_to_parquet(pointers)
    while True:
        parents_df = pointers.select(col("component").alias("node")).distinct()
        if parents_df.join(pointers, "node", "left_semi").isEmpty():
            return pointers
        pointers = checkpoint_to_parquet(_remap_ids(pointers, "component", pointers))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes = np.unique(edges)
    endpoints = nodes.searchsorted(edges)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = nodes[parent] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parent][is_non_root]}
    )
