"""Tests for shard assignment against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barflow.llm import queries, sharding
from tests.llm.support import create_df, load_texts


def min_shard_capacity(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(n_shards - 1):
        min_capacities = [
            np.maximum(min_capacities[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def assert_contiguous_slots(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert (
        len(counts) == n_shards
        and sorted((row.shard, row.slot) for row in rows) == expected_slots
    )


def test_slots_are_contiguous_and_identical_texts_share_a_shard(spark, corpus):
    rows = queries.document_shards(spark, corpus).collect()
    texts = load_texts(corpus)
    assert_contiguous_slots(rows, 8)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert {row.doc_id: row[1:4] for row in rows} == {
        doc_id: (len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded_texts.items()
    }


@pytest.mark.parametrize("hot_share", [0, 1 / 3])
def test_shard_boundaries_minimize_max_shard_size(spark, monkeypatch, hot_share):
    monkeypatch.setattr(sharding, "FAN_BITS", 3)
    rng = random.Random(4)
    groups = [
        None if rng.random() < hot_share else rng.randrange(400) for _ in range(900)
    ]
    rows = [
        (n, group, int(rng.paretovariate(2) * 10)) for n, group in enumerate(groups)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, site int, tokens int")
    sharded_df = sharding.assign_shards(docs_df, 5, col("tokens"), "site")
    rows = sharded_df.orderBy(sharding.group_key("site")).collect()

    assert_contiguous_slots(rows, 5)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert len({(row.site, row.shard) for row in rows}) == len(set(groups))
    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row.site] += row.size
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == min_shard_capacity(group_sizes.values(), 5)


def test_handles_nulls_duplicate_rows_column_name_collisions_and_fewer_groups_than_shards(
    spark,
):
    docs_df = create_df(spark, [(1, "a"), (1, "a"), (None, "bb"), (None, None)])
    docs_df = docs_df.withColumns(
        {"key": lit(7), "offset": lit(8), "shard": lit("old")}
    )
    rows = sharding.assign_shards(docs_df, 8).orderBy("text").collect()
    assert_contiguous_slots(rows, 3)
    assert [(row.size, row.key, row.offset) for row in rows] == [
        (n, 7, 8) for n in (1, 2, 2, 3)
    ]


def test_handles_empty_input(spark):
    assert sharding.assign_shards(create_df(spark, []), 8).collect() == []
