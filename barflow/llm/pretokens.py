"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

A pre-token is an added token, an English contraction, a run of whitespace, or a run of letters,
numbers or other characters with an optional leading space.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import as_binary, lengths_to_offsets, ranges
from barflow.llm.text import SLICE_BYTES, code_points, slice_by_size, utf8_bytes
from barflow.llm.vocabulary import GAP, SPACE, BpeVocabulary

# Identical pre-tokens are merged once per partition chunk of this size, which bounds task memory.
MERGE_BYTES = 10 << 20

# Longer pre-tokens could take thousands of merge steps, so they are split where no merge can cross.
_LONG_BYTES = 1024

# Suffixes that form a contraction after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``symbols`` holds the unmerged ids of each distinct pre-token, followed by a ``GAP`` separator
    that is included in ``lengths``. ``uses`` and ``offsets`` form a ragged array of each text's
    pre-token indices.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: BpeVocabulary) -> "PreTokens":
        """Pre-tokenize the texts and encode each distinct pre-token as byte-level token ids."""
        chunks = slice_by_size(texts, pc.binary_length(texts), SLICE_BYTES)
        pretokens, counts = zip(
            *(_split_pretokens(chunk, vocabulary) for chunk in chunks)
        )
        encoded = pa.concat_arrays(pretokens).dictionary_encode()
        data, byte_offsets = utf8_bytes(encoded.dictionary)
        symbols = np.insert(vocabulary.byte_ids[data], byte_offsets[1:], GAP)
        lengths = np.diff(byte_offsets) + 1

        is_added = pc.is_in(
            encoded.dictionary, pa.array(list(vocabulary.added), pa.binary())
        )
        added_idx = np.flatnonzero(is_added)
        starts = byte_offsets[added_idx] + added_idx
        symbols[starts] = [
            vocabulary.added[encoded.dictionary[i].as_py()] for i in added_idx
        ]
        symbols = np.delete(symbols, ranges(starts + 1, lengths[added_idx] - 2))
        lengths[added_idx] = 2
        return cls(
            symbols,
            lengths,
            encoded.indices.to_numpy(),
            lengths_to_offsets(np.concatenate(counts)),
        )


def drop_overlapping_merges(
    left_positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Filter sorted merge positions to non-overlapping pairs, leftmost first: aaa becomes aa, a."""
    indices = np.arange(len(left_positions))
    chain_starts = np.where(left_positions == np.roll(right_positions, 1), 0, indices)
    return left_positions[(indices - np.maximum.accumulate(chain_starts)) % 2 == 0]


def _split_pretokens(
    texts: pa.Array, vocabulary: BpeVocabulary
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all pre-tokens and the pre-token count of each text."""
    data, byte_offsets = utf8_bytes(texts)
    chars, char_offsets = code_points(texts)
    char_to_byte = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    added_spans = np.searchsorted(
        char_to_byte, _find_added_token_spans(data.tobytes(), byte_offsets, vocabulary)
    )
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[char_offsets] = is_boundary[added_spans] = True
    is_start = _pretoken_start_mask(chars, vocabulary.classes.take(chars), is_boundary)
    is_start[
        ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    split_offsets = char_to_byte.compress(is_start)
    if np.diff(split_offsets).max(initial=0) > _LONG_BYTES:
        split_offsets = np.union1d(
            split_offsets, _find_merge_boundaries(data, vocabulary)
        )
    return as_binary(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, byte_offsets)
    )


def _find_merge_boundaries(data: np.ndarray, vocabulary: BpeVocabulary) -> np.ndarray:
    """Return the offsets that no merge can cross because their byte pair occurs in no token."""
    token_bytes, token_offsets = utf8_bytes(vocabulary.spellings)
    inner_idx = ranges(
        token_offsets[:-1] + 1, np.maximum(np.diff(token_offsets) - 1, 0)
    )
    is_known_pair = np.zeros((256, 256), bool)
    is_known_pair[token_bytes[inner_idx - 1], token_bytes[inner_idx]] = True
    return np.flatnonzero(~is_known_pair[data[:-1], data[1:]]) + 1


def _find_added_token_spans(
    data: bytes, byte_offsets: np.ndarray, vocabulary: BpeVocabulary
) -> np.ndarray:
    """Return the (start, end) byte span of each added token in a text, preferring the longest match."""
    tokens = sorted(
        (token for token in vocabulary.added if token in data), key=len, reverse=True
    )
    spans = []
    if tokens:
        find_matches = re.compile(b"|".join(map(re.escape, tokens))).finditer
        spans = [
            match.span()
            for text_span in pairwise(byte_offsets)
            for match in find_matches(data, *text_span)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _pretoken_start_mask(
    chars: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Mark the characters that start a pre-token. Matches and lookarounds never cross a boundary."""
    is_space = char_classes == SPACE
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (chars[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
