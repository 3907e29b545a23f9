"""Line-level deduplication: remove repeated runs of lines, found by winnowing over line hashes.

1. Each line starts a window covering the shortest run that qualifies for removal. The minimum line
   hash in the window is its fingerprint, so two copies of a run always select the same line.
2. Fingerprint positions are filtered to those whose fingerprint occurs more than once.
3. Each match is extended in both directions, one line at a time, into candidate runs. Matching
   runs are grouped rather than compared pairwise, so a line that appears in every document costs
   no more than any other. Longer runs are covered by chains of overlapping runs.
4. Only the first occurrence in each group is kept.

Only hashes and line numbers are shuffled until the last step, which shuffles the texts once.
"""

import operator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.llm.frames import unique_column_name
from barflow.llm.ragged import as_lists, as_structs, segment_ids, segment_sums
from barflow.llm.text import SLICE_BYTES, apply_text_kernel, string_hashes, utf8_bytes
from barflow.operators.groups import Groups
from barflow.sources.scratch import keeps_only_result, checkpoint_to_parquet

# A fingerprint line with its surrounding lines. Positions outside the text have line number -1.
_CONTEXTS_SCHEMA = (
    "array<struct<hashes: array<bigint>, words: array<int>, numbers: array<int>>>"
)


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of lines that occurs earlier, and add ``n_removed_lines``.

    By default every duplicate line is removed, however short. Raise ``min_words`` to keep short ones.

    A run qualifies if it has ``min_lines`` lines, or fewer lines with at least ``min_words`` words
    in total. Occurrences are ordered by ``doc_id``, then by position in the text. Lines are split
    on line feeds, trimmed and compared by 64-bit hash. Blank lines are not compared or counted, and
    are removed only from inside a removed run. If every line is removed, the text becomes empty.

    Every input row is returned. Null texts stay null, and rows with a null id pass through
    unchanged. Duplicate rows count as one document and get the same result. Different texts with
    the same id count as separate documents, ordered by text hash.
    """
    if min_lines < 2:
        raise ValueError(
            "A window has at least 2 lines; min_words=1 deletes every repeated line"
        )
    # Each non-blank line has a word, so a window wider than min_words finds no extra matches.
    # At least two lines are needed to span blank lines.
    min_lines = min(min_lines, max(min_words, 2))
    deletion_col = unique_column_name(docs, "cut")
    lines_col = unique_column_name(docs, "lines")
    deletions = _find_lines_to_delete(docs, min_lines, min_words).select(
        struct("*").alias(deletion_col)
    )
    doc_id, text_hash, deleted = (
        col(deletion_col)[name] for name in ("doc_id", "version", "deleted")
    )
    join_condition = (col("doc_id") == doc_id) & (xxhash64("text") == text_hash)
    remaining = array_except(sequence(lit(0), size(lines_col) - 1), deleted)
    deduped_text = array_join(
        transform(remaining, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    return (
        docs.join(deletions.hint("shuffle_hash"), join_condition, "left")
        .withColumn(lines_col, when(deleted.isNotNull(), split("text", "\n")))
        .withColumn(
            "text", when(deleted.isNotNull(), deduped_text).otherwise(col("text"))
        )
        .withColumn(
            "n_removed_lines", coalesce(array_size(deleted), lit(0)).cast("bigint")
        )
        .drop(deletion_col, lines_col)
    )


@keeps_only_result
def _find_lines_to_delete(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    contexts = apply_text_kernel(
        partial(_winnow, min_lines, min_words),
        "text",
        _CONTEXTS_SCHEMA,
        2 * SLICE_BYTES,
    )
    fingerprints = (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("version"), inline(contexts))
        .withColumn("fingerprint", col("hashes")[min_lines - 1])
    )
    matches = _find_duplicates_by_key(fingerprints, "fingerprint")
    runs = matches.select(
        "doc_id", "version", inline(_candidate_runs(min_lines, min_words))
    )
    position = struct("doc_id", "version", "first")
    return (
        _find_duplicates_by_key(runs, "run", F.min(position).alias("earliest"))
        .filter(position > col("earliest"))
        .select("doc_id", "version", explode(sequence("first", "last")).alias("number"))
        .groupBy("doc_id", "version")
        .agg(collect_set("number").alias("deleted"))
    )


def _find_duplicates_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Return rows with a duplicate key, joined to per-key aggregates. Skewed keys are salted."""
    df = checkpoint_to_parquet(df)
    key_stats = df.groupBy(key).agg(count("*").alias("count"), *agg_exprs)
    key_stats = checkpoint_to_parquet(key_stats.filter("count > 1"))
    return Groups.from_sizes(key_stats, [key]).join(df, key_stats)


def _candidate_runs(min_lines: int, min_words: int) -> Column:
    """Build an array of the qualifying runs of up to ``min_lines`` lines around a fingerprint."""
    runs = []
    for first in range(min_lines):
        for last in range(min_lines - 1, first + min_lines):
            hashes, word_counts, line_numbers = (
                [col(name)[i] for i in range(first, last + 1)]
                for name in ("hashes", "words", "numbers")
            )
            is_long_enough = (reduce(operator.add, word_counts) >= min_words) | (
                len(word_counts) == min_lines
            )
            run = struct(
                xxhash64(*hashes).alias("run"),
                line_numbers[0].alias("first"),
                line_numbers[-1].alias("last"),
            )
            runs.append(
                when(
                    is_long_enough & (line_numbers[0] >= 0) & (line_numbers[-1] >= 0),
                    run,
                )
            )
    return array_compact(array(*runs))


def _winnow(min_lines: int, min_words: int, texts: pa.Array) -> pa.ListArray:
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.values)
    raw_offsets = raw_lines.offsets.to_numpy()
    non_blank_idx = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_idx)
    offsets = np.searchsorted(non_blank_idx, raw_offsets)
    hashes = string_hashes(lines).view(np.int64)
    word_counts = _word_counts(lines)
    line_to_text = segment_ids(np.diff(offsets))

    def get_neighbours(
        centres: np.ndarray, shifts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shifted line indices, clipped to each centre's text, and an in-bounds mask."""
        shifted = centres[:, None] + shifts
        text_idx = line_to_text[centres, None]
        clipped = np.clip(shifted, offsets[text_idx], offsets[text_idx + 1] - 1)
        return clipped, clipped == shifted

    lookahead_idx, in_bounds = get_neighbours(
        np.arange(len(lines)), np.arange(min_lines)
    )
    is_full_window = np.arange(1, min_lines + 1) == min_lines
    is_long_enough = in_bounds & (
        is_full_window | (word_counts[lookahead_idx].cumsum(axis=1) >= min_words)
    )
    starts = np.flatnonzero(is_long_enough.any(axis=1))
    ends = starts + is_long_enough[starts].argmax(axis=1)
    # Reverse each window so that argmin breaks ties with the rightmost minimum.
    windows = np.minimum(lookahead_idx[starts, ::-1], ends[:, None])
    fingerprint_idx = np.unique(
        windows[np.arange(len(windows)), hashes[windows].argmin(axis=1)]
    )

    context_idx, in_bounds = get_neighbours(
        fingerprint_idx, np.arange(1 - min_lines, min_lines)
    )
    line_numbers = np.where(
        in_bounds, (non_blank_idx - raw_offsets[line_to_text])[context_idx], -1
    ).astype(np.int32)
    context_offsets = np.arange(len(fingerprint_idx) + 1) * context_idx.shape[1]
    contexts = as_structs(
        hashes=as_lists(hashes[context_idx].ravel(), context_offsets),
        words=as_lists(word_counts[context_idx].ravel(), context_offsets),
        numbers=as_lists(line_numbers.ravel(), context_offsets),
    )
    return as_lists(contexts, np.searchsorted(fingerprint_idx, offsets))


def _word_counts(trimmed_lines: pa.Array) -> np.ndarray:
    data, byte_offsets = utf8_bytes(trimmed_lines)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return segment_sums(is_space & ~np.roll(is_space, 1), byte_offsets, np.int32) + 1
