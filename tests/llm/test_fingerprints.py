"""Tests for winnowing against a brute-force reference and its match detection guarantee."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barflow.llm.fingerprints import _winnow, fingerprint, jaccard_similarity
from barflow.llm.ragged import GOLDEN_RATIO_64, mix64
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, create_df

TEXT_STRATEGY = st.text("ab\x00é🙂", max_size=40)


def brute_force_fingerprints(text, ngram_size, window_size):
    """Return (position, unsigned hash) pairs by hashing each n-gram from scratch and scanning each window."""
    digits = [ord(character) + 1 for character in text] + [0] * (
        ngram_size - len(text)
    ) * bool(text)
    ngrams = [
        digits[start : start + ngram_size]
        for start in range(len(digits) - ngram_size + 1)
    ]
    raw_hashes = [
        sum(d * int(GOLDEN_RATIO_64) ** i for i, d in enumerate(reversed(g))) % 2**64
        for g in ngrams
    ]
    hashes = mix64(np.array(raw_hashes, np.uint64)).tolist()
    positions = range(len(hashes))
    windows = [
        positions[i : i + window_size]
        for i in positions
        if i == 0 or i + window_size <= len(hashes)
    ]
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


def pairs(printed, shift=0):
    return [
        (pos - shift, h % 2**64)
        for pos, h in zip(printed["positions"], printed["hashes"])
    ]


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1), st.integers(1, 7), st.integers(1, 9))
def test_selects_rightmost_minimum_per_window(texts, ngram_size, window_size):
    fingerprints = _winnow(
        ngram_size, window_size, pa.array(texts, pa.string())
    ).to_pylist()
    assert list(map(pairs, fingerprints)) == [
        brute_force_fingerprints(text, ngram_size, window_size) for text in texts
    ]


@settings(deadline=None)
@given(
    st.text("abc", min_size=10, max_size=10),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
)
def test_locates_shared_substring_of_guaranteed_length(
    substring, prefix_a, prefix_b, suffix
):
    fp_a, fp_b = _winnow(
        4, 7, pa.array([prefix_a + substring + suffix, prefix_b + substring])
    ).to_pylist()
    matches = set(pairs(fp_a, len(prefix_a))) & set(pairs(fp_b, len(prefix_b)))
    assert any(0 <= position < 7 for position, _ in matches)


def test_fingerprint_handles_edge_case_and_duplicate_texts(spark):
    docs = create_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn("hashes", lit(None))
    fingerprints = [row[0] for row in docs.select(fingerprint("text")).collect()]
    assert list(map(pairs, fingerprints)) == [
        brute_force_fingerprints(text or "", 16, 25) for text in EDGE_CASE_TEXTS
    ]
    assert len({row.digest for row in fingerprints}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    assert create_df(spark, []).select(fingerprint("text")).collect() == []


def test_jaccard_similarity_reflects_overlap_of_long_texts(spark):
    first, second, third = (generate_text(seed, 30_000) for seed in range(3))
    rows = [
        (first, first),
        (first + second, first + third),
        (first, third),
        ("a", ""),
        (None, ""),
    ]
    text_pairs = create_df(spark, rows, "one string, other string")
    similarities = text_pairs.select(
        jaccard_similarity(fingerprint("one"), fingerprint("other"))
    ).collect()
    np.testing.assert_allclose(np.ravel(similarities), [1, 1 / 3, 0, 0, 1], atol=0.01)
