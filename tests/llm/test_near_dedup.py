"""Tests for near-duplicate grouping and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from barflow.llm import near_dedup, queries, statements
from barflow.llm.components import connected_components
from barflow.llm.minhash import MinHash
from barflow.operators import groups
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    run_sql,
    create_df,
    words,
)
from tests.support import assert_same_rows, setting


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def shingles(text):
    return set(zip(*(words(text)[n:] for n in range(5))))


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def apply_random_edits(text, n_edits, rng):
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = str(rng.random())
    return " ".join(edited_words)


def test_near_duplicate_groups_match_reference_sql(spark, corpus):
    expected = run_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, corpus)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_documents(spark, corpus), expected)


def test_groups_near_threshold_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_WEIGHTS", (6000, 6000))
    monkeypatch.setattr(groups, "BROADCAST_KEYS", 0)
    rng = random.Random(6)
    variants = [
        apply_random_edits(generate_text(0, 120), rng.choice([2, 2, 3]), rng)
        for _ in range(200)
    ]
    edit_chain = itertools.accumulate(
        [2] * 20,
        lambda text, n: apply_random_edits(text, n, rng),
        initial=generate_text(1, 120),
    )
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(n, 40)}" for n in range(10, 60)
    ]
    texts = [*variants, *edit_chain, *shared_prefix_texts, *[variants[0]] * 150]
    rng.shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    expected = find_connected_components(range(len(texts)), edges)
    assert 60 < len(set(expected.values())) < 240
    with setting(spark, groups.TASK_ROWS_CONF_KEY, "140"):
        rows = near_dedup.near_duplicate_groups(
            create_df(spark, enumerate(texts))
        ).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_handles_nulls_duplicate_rows_column_name_collisions_and_exact_threshold(spark):
    rows = [
        *[(1, "a b c d e f g h i"), (1, "a b c d e f g h i"), (2, "A B C D E F G H")],
        *[(3, "p q r s t u v w"), (4, "p q r s t u v")],
        *[
            (5, None),
            (6, None),
            (7, " "),
            (8, " "),
            (9, "É x"),
            (10, "é X"),
            (11, "É\nX"),
        ],
        *[(None, "É x"), (None, "É x"), (12, "one text"), (12, "another text")],
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"kept": lit(False), "document": create_map()}
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduped_df.orderBy("doc_id").collect()]
    assert ids == [None, None, 1, 3, 4, 5, 6, 7, 8, 9, 10, 12]


def test_id_with_two_texts_does_not_reintroduce_duplicates(spark):
    duplicate_text = generate_text(0, 30)
    rows = [
        (n, text) for n in range(12) for text in (duplicate_text, generate_text(n, 30))
    ]
    deduped_rows = near_dedup.drop_near_duplicates(create_df(spark, rows)).collect()
    assert [row.doc_id for row in deduped_rows if row.text == duplicate_text] == [0]
    assert len({row.doc_id for row in deduped_rows}) == len(deduped_rows) > 1


@pytest.mark.parametrize(
    ("few", "join"),
    [(groups.BROADCAST_KEYS, "BroadcastHashJoin"), (0, "ShuffledHashJoin")],
)
def test_dedup_uses_hash_join_without_sorting(spark, monkeypatch, few, join):
    monkeypatch.setattr(groups, "BROADCAST_KEYS", few)
    docs_df = create_df(
        spark, [("a", 1), ("A", 2), ("b", 3), ("a", None)], "text string, doc_id bigint"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = near_dedup.drop_near_duplicates(docs_df)
        plan = get_physical_plan(deduped_df)
    assert join in plan and "Sort" not in plan
    assert set(deduped_df.collect()) == {("a", 1), ("b", 3), ("a", None)}


def test_handles_empty_input(spark):
    assert near_dedup.drop_near_duplicates(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("low_bits", [1, 2, 4])
def test_corrected_estimates_are_unbiased(low_bits):
    minhash = MinHash(low_bits=low_bits)
    rng = random.Random(7)
    errors = []
    for seed in range(100):
        texts = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed // 2, rng),
        ]
        bits = np.array(
            minhash._sketch(pa.array(texts)).field("bits").to_pylist()
        ).view(np.uint64)
        errors.append(
            minhash.estimates(bits[0], bits[1:])[0]
            - jaccard_similarity(*map(shingles, texts))
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError):
        MinHash(threshold=0.5)


def test_finds_connected_components_when_graph_exceeds_task_row_limit(spark):
    rng = random.Random(8)
    path_edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    star_edges = [(999, leaf) for leaf in range(100, 170)]
    edges = [*path_edges, *star_edges, *star_edges, (500, 501), (7, 7)]
    with setting(spark, groups.TASK_ROWS_CONF_KEY, "50"):
        components_df = connected_components(
            create_df(spark, [*edges, (600, None)], "a bigint, b bigint")
        )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(components_df.collect()) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )
