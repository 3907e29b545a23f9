"""Tests for exact quality counts and classifier performance on held-out documents."""

import numpy as np
import pytest

from barflow.llm import queries, statements
from barflow.llm.quality import COUNT_COLUMNS, classify_quality
from barflow.llm.quality_model import (
    _collect_training_sample,
    fit_quality_model,
    platt_scaling,
)
from tests.llm.support import get_physical_plan, generate_text, run_sql, create_df
from tests.support import assert_same_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))


def test_counts_match_reference_sql_in_a_single_pass(spark, corpus):
    classified_df = queries.document_quality(spark, corpus)
    assert get_physical_plan(classified_df).count(
        "over_texts"
    ) == 1 and "Exchange" not in get_physical_plan(classified_df)
    expected = run_sql(statements.QUALITY_COUNTS_SQL, corpus)
    assert_same_rows(classified_df.select(expected.column_names), expected)


def test_base_rules_at_boundary_values(spark, untrained):
    repeated_phrase = "a b c d e " * 2
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeated_phrase + generate_text(1, 40),
        repeated_phrase + generate_text(1, 39),
        None,
    ]
    rows = classify_quality(create_df(spark, enumerate(texts)), untrained).collect()
    assert [row.n_repeat_words for row in rows] == [0, 0, 10, 10, 0]
    assert [row.kept for row in rows] == [False, True, True, False, False]
    assert {row.quality_probability for row in rows} == {0.5}


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 4 > 0"), max_rows=800)
    held_out_df = classify_quality(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    predictions = held_out_df.select(
        "quality", "kept", "base_failed", "quality_probability"
    ).toPandas()
    assert (predictions.kept == predictions.quality).mean() > 0.96
    assert predictions.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert predictions.query("quality == 0 and not base_failed").kept.mean() < 0.1
    assert predictions.quality_probability.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.03
    )


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 3, 20_000)
    targets = (rng.logistic(size=len(margins)) < 0.5 * margins - 1).astype(int)
    assert platt_scaling(margins, targets) == pytest.approx((0.5, -1), abs=0.05)


def test_training_excludes_invalid_labels_and_ignores_partitioning(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, "$$ ## " * 20),
        (3, None),
        (4, "x"),
        (5, "y"),
    ]
    docs_df = create_df(spark, [*rows, (None, "z")])
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 1),
        (None, 1),
    ]
    model = fit_quality_model(
        docs_df.repartition(3), create_df(spark, label_rows, LABELS_SCHEMA)
    )
    expected_model = fit_quality_model(
        create_df(spark, rows[1:4]), create_df(spark, label_rows[1:4], LABELS_SCHEMA)
    )
    assert model.bias == expected_model.bias and np.array_equal(
        model.weights, expected_model.weights
    )
    high_quality_row, _, low_quality_row, *_ = classify_quality(
        docs_df, model
    ).collect()
    assert (
        high_quality_row.quality_probability > 0.5 > low_quality_row.quality_probability
    )


def test_training_sample_respects_row_and_size_limits(spark):
    docs_df = create_df(spark, [(n, generate_text(n, 10) + " ") for n in range(30)])
    labels_df = create_df(spark, [(n, n % 2) for n in range(30)], LABELS_SCHEMA)
    assert (
        len(_collect_training_sample(docs_df, labels_df, "quality", 7, 10_000)[0]) == 7
    )
    assert (
        len(_collect_training_sample(docs_df, labels_df, "quality", 25, 20 * 70)[0])
        == 20
    )


def test_handles_empty_input_and_column_name_collisions(spark, untrained):
    assert (
        classify_quality(create_df(spark, []), untrained)
        .select(*COUNT_COLUMNS)
        .collect()
        == []
    )
    docs_df = create_df(
        spark, [("a b", "old", None)], "text string, kept string, probability int"
    )
    row = classify_quality(docs_df, untrained).first()
    assert (row.kept, row.probability, row.n_words) == (False, None, 2)
