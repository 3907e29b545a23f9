"""Exact token counts using vectorized BPE merges, without materializing each text's token ids.

The distinct pre-tokens of a batch are stored in one ragged array. Each iteration merges the
lowest-ranked pair of every pre-token in a few array operations. A pre-token with no mergeable pair
is removed from the array, and its number of remaining symbols is its token count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from barflow.llm.pretokens import MERGE_BYTES, PreTokens, drop_overlapping_merges
from barflow.llm.ragged import lengths_to_offsets, segment_sums
from barflow.llm.text import apply_text_kernel
from barflow.llm.vocabulary import NO_MERGE, BpeVocabulary


def token_count(text: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Count the tokens in each full text, matching the tokenizers library. Requires no shuffle.

    BOS and EOS tokens are not added, and a special token appearing in the text counts as one.
    Returns 0 for null or empty text.
    """
    return apply_text_kernel(
        partial(_count_tokens_batch, vocabulary), text, "bigint", MERGE_BYTES
    )


def _count_tokens_batch(vocabulary: BpeVocabulary, texts: pa.Array) -> pa.Array:
    pretokens = PreTokens.of(texts, vocabulary)
    counts = _count_symbols_after_merges(
        pretokens.symbols, pretokens.lengths, vocabulary
    )
    return pa.array(segment_sums(counts[pretokens.uses], pretokens.offsets))


def _count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: BpeVocabulary
) -> np.ndarray:
    """Count the symbols in each sequence after all merges, excluding its trailing separator."""
    counts = lengths - 1
    active = np.arange(len(lengths))
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
        keep_mask = min_ranks != NO_MERGE
        merge_idx = np.flatnonzero(keep_mask & (ranks == min_ranks))
        merge_idx = drop_overlapping_merges(merge_idx, merge_idx + 1)
        symbols[merge_idx] = vocabulary.merges[ranks[merge_idx], 2]
        keep_mask[merge_idx + 1] = False
        is_new_pair = np.zeros(len(symbols), bool)
        is_new_pair[merge_idx] = is_new_pair[merge_idx - 1] = True

        lengths = segment_sums(keep_mask, offsets)
        active = active[lengths > 0]
        lengths = lengths[lengths > 0]
        counts[active] = lengths - 1
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        ranks = ranks[keep_idx]
        new_idx = np.flatnonzero(is_new_pair[keep_idx])
        ranks[new_idx] = vocabulary.ranks(
            symbols[new_idx], symbols.take(new_idx + 1, mode="wrap")
        )
    return counts
