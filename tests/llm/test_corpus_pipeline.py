"""Stage-level tests on constructed cases and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barflow.sources.scratch import checkpoint_to_parquet
from tests.llm.support import load_sample_table, create_df, words
from tests.support import get_sample_data_dir

INPUT_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, kept string, size string"


def load_clean_texts(count):
    """Load sample texts labelled high quality that share no shingles, each flattened to one line."""
    docs = load_sample_table("documents", "sf0.01").join(
        load_sample_table("labels", "sf0.01"), "doc_id"
    )
    texts, seen = [], set()
    for row in docs.sort_by("doc_id").to_pylist():
        tokens = words(row["text"])
        shingles = list(zip(*(tokens[i:] for i in range(5))))
        if row["quality"] and 200 < len(shingles) == len(set(shingles) - seen):
            texts.append(" ".join(tokens))
            seen.update(shingles)
    return texts[:count]


def test_each_stage_processes_previous_stage_output(spark):
    first, second, third, *other_texts = load_clean_texts(12)
    texts = {
        1: first,
        2: second,
        # Synthetic low-quality document: a clean text with symbols between the words.
        3: "$$$ ".join(words(third)),
        4: None,
        5: first,
        6: f"{third}\n{second}",
        7: f"{first} end",
    } | dict(enumerate(other_texts, 8))
    rows = [
        (doc_id, text, (None, "a")[doc_id % 2], -1, "mine", None)
        for doc_id, text in texts.items()
    ]
    docs = create_df(spark, [*rows, rows[0]], INPUT_SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_df(spark, [], INPUT_SCHEMA).dtypes
        docs = checkpoint_to_parquet(stage(spark, docs, get_sample_data_dir("sf0.01")))
        results.append(docs.collect())

    filtered, line_deduped, near_deduped, mixed, encoded = (
        Counter(r.doc_id for r in rs) for rs in results
    )
    assert texts.keys() - filtered.keys() == {3, 4}
    assert filtered - line_deduped == {5: 1}
    assert [row[1:] for row in results[1] if row.doc_id == 6] == [
        (third, None, len(third), "mine", None)
    ]
    assert line_deduped - near_deduped == {1: 1, 7: 1}
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == mixed[1] == 2
    assert encoded == mixed and all(row.decodes_to_text for row in results[4])


def test_line_dedup_keeps_only_first_occurrence_of_short_line(spark):
    # Synthetic page texts with a shared footer.
    texts = ["one\nBack to top", "two\nBack to top\nthree\ntwo", "Back to top"]
    docs = create_df(spark, enumerate(texts))
    deduped = corpus_pipeline.delete_repeated_lines(
        spark, docs, get_sample_data_dir("sf0.01")
    )
    assert sorted(deduped.collect()) == [(0, "one\nBack to top"), (1, "two\nthree")]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, None, 1, 2, 3, 3, 4]),
        ("near_dedup", [None, None, 1, 2, 3, 4]),
        ("source_mixing", [None, None, None, 1, 2, 3, 3, 3, 3, 4]),
        ("bpe_encoding", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_empty_or_long_texts(spark, name, ids):
    short_text, *other_texts = load_clean_texts(100)
    texts = [(None, short_text), (1, None), (2, ""), (3, short_text), (3, short_text)]
    rows = [(doc_id, text, "a", None, None, None) for doc_id, text in texts]
    rows += [(4, "\n".join(other_texts), None, 0, "mine", "mine"), (None,) * 6]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, create_df(spark, rows, INPUT_SCHEMA), get_sample_data_dir("sf0.01")
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(ids)


def test_run_cleans_up_intermediate_tables(spark, corpus):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    encoded = corpus_pipeline.run(spark, corpus).drop("token_ids").collect()
    assert len(encoded) > 150 and all(
        row.n_tokens and row.decodes_to_text for row in encoded
    )
    assert len(set(checkpoint_dir.glob("table-*")) - existing_tables) == 1


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            load_sample_table(name).schema.empty_table(), tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
