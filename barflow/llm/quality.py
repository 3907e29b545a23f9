"""Quality filtering: count-based rules that reject short or repetitive texts, and a trained classifier."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from barflow.llm.quality_model import QualityModel
from barflow.llm.ragged import as_structs, segment_ids, ranges, segment_sums
from barflow.llm.text import (
    WORD_PATTERN,
    Pieces,
    ngram_hashes,
    apply_text_kernel,
    utf8_bytes,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The characters that count as symbols, and the word n-gram size used to detect repetition.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Fixed thresholds for quality filtering. None of them depends on the corpus."""

    min_words: int = 10
    max_repeat_pct: int = 20
    keep_probability: float = 0.5
    high_probability: float = 0.9


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, the classifier score and a keep flag to each document. Map-only.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: too few words, or too high a share of repeated words;
    - ``quality_probability`` and its ``quality_tier``: low, medium or high;
    - ``kept``: the base rules pass and the tier is not low.

    A null or empty text has counts of 0 and fails the base rules. Rows are scored independently, so
    duplicate rows get the same result, and nulls in other columns have no effect.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    metrics = apply_text_kernel(
        partial(_compute_quality_metrics, model),
        text_col,
        f"struct<{fields}, probability: double>",
    )
    n_words = metrics["n_words"]
    probability = metrics["probability"]
    too_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_pct * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    tier = (
        when(probability < thresholds.keep_probability, "low")
        .when(probability < thresholds.high_probability, "medium")
        .otherwise("high")
    )
    return docs.withColumns(
        {name: metrics[name] for name in COUNT_COLUMNS}
        | {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= thresholds.keep_probability),
            "quality_probability": probability,
            "quality_tier": tier,
        }
    )


def _compute_quality_metrics(model: QualityModel, texts: pa.Array) -> pa.StructArray:
    words = Pieces.words(texts)
    data, byte_offsets = utf8_bytes(words.distinct)
    symbol_counts = segment_sums(
        np.isin(np.arange(256), list(SYMBOLS)).take(data), byte_offsets
    )
    return as_structs(
        n_words=words.counts,
        word_chars=segment_sums(
            pc.utf8_length(words.distinct).to_numpy().take(words.ids), words.offsets
        ),
        n_symbols=segment_sums(symbol_counts.take(words.ids), words.offsets),
        n_dup_lines=_count_repeated_lines(Pieces.lines(texts)),
        n_repeat_words=_count_repeated_words(words),
        probability=model.probabilities(texts, words),
    )


def _count_repeated_lines(lines: Pieces) -> np.ndarray:
    has_word = pc.match_substring_regex(lines.distinct, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(((segment_ids(lines.counts) << 32) | lines.ids)[has_word[lines.ids]])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count each text's words in repeated n-grams. Hash matches are verified word by word."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = ranges(words.offsets[:-1], n_windows)
    group_ids = segment_ids(n_windows)
    hashes = ngram_hashes(
        words.ids.view(np.uint32), words.offsets[[0, -1]], REPEAT_WINDOW
    )[0]
    keys = np.sort(
        ((hashes.view(np.int64).take(starts) + group_ids) << 32)
        | np.arange(len(starts))
    )
    hash_matches = np.flatnonzero((keys[1:] >> 32) == (keys[:-1] >> 32))
    candidates = keys[np.union1d(hash_matches, hash_matches + 1)].astype(np.uint32)
    starts = starts[candidates]
    group_ids = group_ids[candidates]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = group_ids * len(words.distinct) + words.ids.take(starts + offset)
        group_ids = (
            pa.array(prefix_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        duplicate_idx = np.flatnonzero(np.bincount(group_ids).take(group_ids) > 1)
        starts = starts.take(duplicate_idx)
        group_ids = group_ids.take(duplicate_idx)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)
