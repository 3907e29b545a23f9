"""Tests for line-level deduplication against a brute-force reference."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from barflow.llm import queries, statements
from barflow.llm.line_dedup import drop_repeated_runs
from barflow.operators.groups import TASK_ROWS_CONF_KEY
from tests.llm.support import generate_text, run_sql, create_df, load_texts, words
from tests.support import assert_same_rows, setting


def brute_force_line_dedup(texts, min_lines, min_words):
    """Track line runs of every length and remove repeats that reach min_lines or min_words."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [n for n, line in enumerate(lines) if words(line)]
        for start, first in enumerate(non_blank_indices):
            for end, last in enumerate(non_blank_indices[start:], start + 1):
                run = tuple(lines[n].strip() for n in non_blank_indices[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len(words(" ".join(run))) >= min_words
                )
                if meets_threshold and run in seen:
                    removed.update(range(first, last + 1))
                seen.add(run)
        remaining_lines = [line for n, line in enumerate(lines) if n not in removed]
        results.append(("\n".join(remaining_lines), len(removed)))
    return results


def test_line_dedup_matches_reference_sql(spark, corpus):
    expected = run_sql(statements.TEXTS_WITHOUT_REPEATED_RUNS_SQL, corpus)
    assert sum(expected["n_removed_lines"].to_pylist()) > 500
    assert_same_rows(queries.documents_without_repeated_runs(spark, corpus), expected)


def test_keeps_each_distinct_corpus_line_exactly_once(spark, corpus):
    def get_sorted_lines(texts):
        lines = (
            line.strip(string.whitespace) for text in texts for line in text.split("\n")
        )
        return sorted(filter(None, lines))

    deduped_rows = queries.documents_without_repeated_runs(spark, corpus).collect()
    distinct_lines = sorted(set(get_sorted_lines(load_texts(corpus).values())))
    assert get_sorted_lines(row.text or "" for row in deduped_rows) == distinct_lines


@pytest.mark.parametrize(("min_lines", "min_words"), [(2, 1), (3, 1), (4, 3), (4, 7)])
def test_matches_brute_force_on_high_frequency_lines(spark, min_lines, min_words):
    rng = random.Random(3)
    lines = ["a", "a", "a", " a\r", "b", "c d", "e f g", "h i j k l m n", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    with setting(spark, TASK_ROWS_CONF_KEY, "20"):
        rows = drop_repeated_runs(
            create_df(spark, enumerate(texts)), min_lines, min_words
        ).collect()
    assert [row[1:] for row in sorted(rows)] == brute_force_line_dedup(
        texts, min_lines, min_words
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    passage = generate_text(1, 50)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"x\n{passage}"),
        (2, "y\nz"),
    ]
    docs_df = create_df(spark, [*rows, (3, passage), (4, None)])
    extra_columns = {
        "cut": lit(7),
        "lines": lit(8),
        "version": lit(9),
        "n_removed_lines": lit(""),
    }
    result = (
        drop_repeated_runs(docs_df.withColumns(extra_columns))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in result] == [
        passage,
        passage,
        passage,
        "x",
        "y\nz",
        "",
        None,
    ]
    assert [row[2:] for row in result] == [(7, 8, 9, n) for n in (0, 0, 0, 1, 0, 1, 0)]


def test_handles_empty_input(spark):
    assert drop_repeated_runs(create_df(spark, [])).collect() == []
