"""Tests for entropy balancing: per-source targets, sampling rates and rounding."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barflow.llm import queries
from barflow.llm.mixing import MixtureConfig, expand_copies, mix
from barflow.operators.groups import TASK_ROWS_CONF_KEY
from tests.llm.support import get_physical_plan, create_df, load_texts, words
from tests.support import setting

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, tokens bigint"


def group_by_source(rows):
    source_names = sorted(
        {row.source for row in rows}, key=lambda name: (name is None, name)
    )
    return [[row for row in rows if row.source == name] for name in source_names]


def redistribute_budget(sizes, weights, budget):
    is_capped = np.zeros(len(sizes), bool)
    while True:
        budget_per_weight = (budget - 2 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        targets = np.where(is_capped, 2 * sizes, weights * budget_per_weight)
        if (targets <= 2 * sizes).all():
            return targets
        is_capped |= targets > 2 * sizes


def test_source_totals_approximate_redistributed_targets(spark, corpus):
    mixed_df = queries.source_mix(spark, corpus)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    expected = {doc_id: len(words(text)) for doc_id, text in load_texts(corpus).items()}
    assert {row.doc_id: row.size for row in rows} == expected
    sizes = np.array(
        [sum(row.size for row in source_rows) for source_rows in group_by_source(rows)]
    )
    targets = redistribute_budget(
        sizes, np.resize([5, 2, 1], len(sizes)), 1.5 * sizes.sum()
    )
    for source_rows, size, target in zip(group_by_source(rows), sizes, targets):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )


def test_rates_are_exponential_in_size_meet_targets_and_ignore_partitioning(spark):
    sizes = np.random.default_rng(2).lognormal(4, 1.5, 3000).astype(int) + 1
    docs_df = create_df(
        spark,
        [(n, "aabcde"[n % 6], int(size)) for n, size in enumerate(sizes)],
        TOKEN_COUNTS_SCHEMA,
    )
    config = MixtureConfig(
        {"a": 40, "b": 26, "c": 6, "d": 0.1}, scale=1.2, max_copies=3
    )
    rows = mix(docs_df, config, col("tokens")).orderBy("doc_id").collect()
    *weighted_sources, unweighted_rows = group_by_source(rows)
    assert {row.copies for row in unweighted_rows} == {0}
    for source_rows in weighted_sources:
        assert sum(r.rate * r.size for r in source_rows) == pytest.approx(
            source_rows[0].target, abs=1
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert max(tilts) == pytest.approx(min(tilts))
    assert sum(r.copies for r in rows) == pytest.approx(
        sum(r.rate for r in rows), rel=0.03
    )
    assert (
        mix(docs_df.repartition(7), config, col("tokens")).orderBy("doc_id").collect()
        == rows
    )


def test_targets_match_reference_when_sources_exceed_task_row_limit(spark):
    sizes = np.random.default_rng(5).lognormal(5, 2, 100).astype(int) + 1
    source_names = [*(f"site {n:02}" for n in range(99)), None]
    docs_df = create_df(
        spark, zip(range(100), source_names, sizes.tolist()), TOKEN_COUNTS_SCHEMA
    )
    with setting(spark, TASK_ROWS_CONF_KEY, "16"):
        rows = (
            mix(docs_df, MixtureConfig((5, 2, 1), scale=1.5), col("tokens"))
            .orderBy("doc_id")
            .collect()
        )
    targets = redistribute_budget(sizes, np.resize([5, 2, 1], 100), 1.5 * sizes.sum())
    assert [row.target for row in rows] == pytest.approx(targets)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, 4),
        (1, None, 4),
        (None, None, 2),
        (2, None, None),
        (3, "wordless", 0),
    ]
    docs_df = create_df(spark, rows, TOKEN_COUNTS_SCHEMA).withColumns(
        {"plan": lit("mine"), "rate": lit("old")}
    )
    mixed_df = mix(docs_df, MixtureConfig([1], scale=5), col("tokens"))
    copies = [
        (row.doc_id, row.copy_no, row.target)
        for row in expand_copies(mixed_df).collect()
    ]
    upsampled_rows = [
        (doc_id, copy_no, 20) for doc_id in (1, 1, None) for copy_no in (0, 1)
    ]
    assert copies == [*upsampled_rows, (2, 0, 20), (3, 0, 0)]
    assert mixed_df.first().plan == "mine"


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix(
            create_df(spark, [], TOKEN_COUNTS_SCHEMA),
            MixtureConfig({None: 1}),
            col("tokens"),
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixtureConfig([1, -1])
