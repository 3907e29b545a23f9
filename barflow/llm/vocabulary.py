"""Load a byte-level BPE vocabulary from ``tokenizer.json`` into arrays for use on executors."""

import json
import os
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from barflow.llm.ragged import GOLDEN_RATIO_64

DEFAULT_FILE = "byte_bpe_50k.json"

# Sentinels: the rank of a pair with no merge rule, and a token id that never merges.
NO_MERGE = np.iinfo(np.int32).max
GAP = -1

# Character classes used for pre-tokenization.
OTHER, LETTER, NUMBER, SPACE = range(4)

# Bytes that byte-level BPE maps to their own code point. The rest map to U+0100 and up, in order.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SLOT_SHIFT = 64 - 18


@dataclass(frozen=True, eq=False)
class BpeVocabulary:
    """BPE lookup tables, serialized with each task (a few megabytes regardless of corpus size).

    ``merges`` has one row (left id, right id, merged id) per rank, and ``spellings`` holds the
    bytes of each id. ``added`` holds the strings that always encode as a single token. Pairs are
    looked up in a table sorted by hash, where the top bits of the hash select the start offset.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    spellings: pa.BinaryArray
    added: dict[bytes, int]
    classes: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray
    slot_starts: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has none."""
        keys = _pair_keys(left, right)
        indices = self.slot_starts.take((keys >> _SLOT_SHIFT).view(np.int64)).astype(
            np.intp
        )
        collisions = (self.sorted_pairs.take(indices) < keys).nonzero()[0]
        indices[collisions] = self.sorted_pairs[:-1].searchsorted(keys[collisions])
        return np.where(
            self.sorted_pairs[indices] == keys, self.sorted_ranks[indices], NO_MERGE
        )


def load_vocabulary(path: str | Path | None = None) -> BpeVocabulary:
    """Load a tokenizer file on the driver, by default from the ``TOKENIZER_DIR`` directory.

    Raises ValueError if this package cannot reproduce the tokenizer's output exactly.
    """
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = spec["model"]["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32)
    if not _is_in_training_order(merges):
        raise ValueError(
            f"{path} has a merge that ranks before one that makes its parts"
        )

    unprintable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {byte: byte for byte in _PRINTABLE} | dict(
        enumerate(unprintable, 0x100)
    )
    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, i in vocab.items()
    }
    id_to_bytes |= {i: token for token, i in added_tokens.items()}
    keys = _pair_keys(merges[:, 0], merges[:, 1])
    order = np.argsort(keys).astype(np.int32)
    slots = np.arange(1 << (64 - _SLOT_SHIFT), dtype=np.uint64) << _SLOT_SHIFT
    return BpeVocabulary(
        byte_ids=np.array(
            [vocab[chr(c)] for c in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        ),
        merges=merges,
        spellings=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        ),
        added=added_tokens,
        classes=_character_classes(),
        sorted_pairs=keys[order],
        sorted_ranks=order,
        slot_starts=keys[order][:-1].searchsorted(slots).astype(np.int32),
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a collision-free hash of each pair of token ids."""
    return ((left.astype(np.int64) << 32) | right).view(np.uint64) * GOLDEN_RATIO_64


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )


def _is_in_training_order(merges: np.ndarray) -> bool:
    """Return whether merges only create later-ranked pairs, so each rank is applied just once."""
    ranks = np.arange(len(merges))
    creation_rank = np.full(merges.max() + 1, -1)
    np.maximum.at(creation_rank, merges[:, 2], ranks)
    return bool((creation_rank[merges[:, :2]].max(axis=1) < ranks).all())


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point.

    Regex engines follow different Unicode versions and disagree on thousands of characters, so
    the classes come from the ``tokenizers`` engine that the file was written for.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, exclude_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes
