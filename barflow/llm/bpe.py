"""Byte-level BPE encoding, using an index of pair occurrences, and decoding.

Each task processes its partition in size-bounded slices. For each slice it indexes the positions
of all mergeable symbol pairs, then processes the ranks present in ascending order. Each step
merges one pair in all texts at once and indexes the newly created pairs under their own, higher
ranks. Encoding and decoding are both map-only and require no shuffle.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from barflow.llm.pretokens import MERGE_BYTES, PreTokens, drop_overlapping_merges
from barflow.llm.ragged import as_binary, as_lists, as_structs, lengths_to_offsets
from barflow.llm.text import SLICE_BYTES, apply_text_kernel, slice_by_size, utf8_bytes
from barflow.llm.vocabulary import GAP, NO_MERGE, BpeVocabulary

# Positions per batch when building the initial index, so that its arrays fit in the CPU cache.
_POSITION_BATCH_SIZE = 1 << 16


def encode(text: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Encode each text as token ids, matching the output of the tokenizers library.

    Nothing is added, truncated or padded. A special token's string inside a text is encoded as
    that token. Null or empty text produces an empty array, and equal texts produce equal ids.
    """
    kernel = partial(_encode_batch, vocabulary)
    return apply_text_kernel(kernel, text, "array<int>", MERGE_BYTES, feeds_python=True)


def decode(ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 bytes become U+FFFD, and a null array
    produces an empty string.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(vocabulary, id_lists)

    return decode_udf(ids)


def encode_and_verify(text: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Encode text as ``ids`` and check that it round-trips (``decodes_to_text``).

    Both steps run in one Python worker, whereas chaining ``encode`` and ``decode`` would need two.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _encode_batch(vocabulary, texts)
        return as_structs(
            ids=ids, decodes_to_text=pc.equal(_decode_batch(vocabulary, ids), texts)
        )

    result_type = "struct<ids: array<int>, decodes_to_text: boolean>"
    return apply_text_kernel(round_trip, text, result_type, MERGE_BYTES)


class _PairIndex:
    """Maps each merge rank to the boundaries between its pair's symbols. Entries may be stale."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index positions by merge rank."""
        mergeable = (ranks != NO_MERGE).nonzero()[0]
        entries = np.sort(
            (ranks[mergeable].astype(np.int64) << 32) | positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise(
            [0, *boundaries.tolist(), len(ranks)] if len(ranks) else []
        ):
            rank = int(ranks[start])
            if rank not in self._places:
                heapq.heappush(self._active, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def ascending(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its positions until the index is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._places.pop(rank), dtype=np.intp)


def _toggle_end_marker(ids):
    """Convert between a merged token's id and the end marker stored at its last byte."""
    return 2 * GAP - ids


def _apply_merges(symbols: np.ndarray, vocabulary: BpeVocabulary) -> None:
    """Apply all merges in place.

    A token stores its id at its first byte, an end marker at its last and negative values in
    between, so both symbols of a pair can be read directly at their boundary.
    """
    token_lengths = pc.binary_length(vocabulary.spellings).to_numpy()
    index = _PairIndex()

    def get_left_ids(positions: np.ndarray) -> np.ndarray:
        preceding = symbols.take(positions - 1)
        return np.maximum(preceding, _toggle_end_marker(preceding))

    def index_pairs(positions: np.ndarray) -> None:
        index.add(
            positions,
            vocabulary.ranks(get_left_ids(positions), symbols.take(positions)),
        )

    for start in range(0, len(symbols), _POSITION_BATCH_SIZE):
        index_pairs(np.arange(start, min(start + _POSITION_BATCH_SIZE, len(symbols))))
    for rank, positions in index.ascending():
        left, right, merged = vocabulary.merges[rank].tolist()
        positions = positions.compress(
            (symbols.take(positions) == right) & (get_left_ids(positions) == left)
        )
        if not len(positions):
            continue
        if left == right:
            positions = np.unique(positions)
            positions = drop_overlapping_merges(
                positions, positions + token_lengths[right]
            )
        starts = positions - token_lengths[left]
        ends = positions + token_lengths[right]
        symbols[starts], symbols[positions], symbols[ends - 1] = (
            merged,
            GAP,
            _toggle_end_marker(merged),
        )
        index_pairs(np.concatenate((starts, ends)))


def _encode_batch(vocabulary: BpeVocabulary, texts: pa.Array) -> pa.ListArray:
    pretokens = PreTokens.of(texts, vocabulary)
    _apply_merges(pretokens.symbols, vocabulary)
    starts = np.flatnonzero(pretokens.symbols > GAP)
    tokens = as_lists(
        pretokens.symbols[starts],
        np.searchsorted(starts, lengths_to_offsets(pretokens.lengths)),
    )
    occurrences = tokens.take(pretokens.uses)
    return as_lists(
        occurrences.values, occurrences.offsets.to_numpy()[pretokens.offsets]
    )


def _list_lengths(lists: pa.Array) -> pa.Array:
    return pc.list_value_length(lists).fill_null(0)


def _decode_batch(vocabulary: BpeVocabulary, id_lists: pa.Array) -> pa.StringArray:
    chunks = slice_by_size(id_lists, _list_lengths(id_lists), SLICE_BYTES)
    return pa.concat_arrays([_decode_slice(vocabulary, chunk) for chunk in chunks])


def _decode_slice(vocabulary: BpeVocabulary, id_lists: pa.Array) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(GAP).to_numpy()
    valid = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.spellings)))
    data, offsets = utf8_bytes(vocabulary.spellings.take(ids[valid]))
    raw_texts = as_binary(
        data,
        offsets[
            np.searchsorted(
                valid, lengths_to_offsets(_list_lengths(id_lists).to_numpy())
            )
        ],
    )
    return pa.array(
        [text.decode("utf-8", "replace") for text in raw_texts.to_pylist()], pa.string()
    )
