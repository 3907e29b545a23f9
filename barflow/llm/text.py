"""Utilities for processing text in size-bounded slices as bytes, characters, words or lines."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from barflow.llm.ragged import GOLDEN_RATIO_64, lengths_to_offsets, ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Kernels use tens of bytes of memory per character, so limit the input size per call.
SLICE_BYTES = 1 << 18

# Arrow batch size for sending text to Python workers, unless the session configures its own.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: Column | str) -> Column:
    """Count words in the JVM, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total size, excluding the first value, is below ``limit``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // limit)) + 1
    return (values[start:end] for start, end in pairwise([0, *cuts, len(values)]))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
    feeds_python: bool = False,
) -> Column:
    """Apply a kernel as an Arrow UDF. The kernel must return one result per input text.

    The kernel receives whole, non-null texts, with invalid UTF-8 bytes replaced by U+FFFD.
    Spark re-evaluates a deterministic UDF for each Python UDF that consumes its result. Set
    ``feeds_python`` to mark the UDF as non-deterministic and avoid this.
    """
    conf = SparkSession.active().conf
    if not conf.get(_BATCH_BYTES_CONF_KEY, None):
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            texts.cast(pa.string()), pc.binary_length(texts), slice_bytes
        )
        results = pa.concat_arrays([kernel(chunk) for chunk in chunks])
        # Python workers are reused across tasks, so release memory before they go idle.
        pa.default_memory_pool().release_unused()
        return results

    udf = process_batch.asNondeterministic() if feeds_python else process_batch
    return udf(make_valid_utf8(coalesce(text, lit(""))))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their offsets."""
    utf32 = str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class Pieces:
    """The non-empty words or lines of a batch of texts, as a dictionary-encoded ragged array.

    ``ids`` index into ``distinct``, so pieces can be compared exactly without comparing strings.
    """

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """Split on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        """Split on line feeds."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, split_texts: pa.ListArray) -> "Pieces":
        non_empty = np.flatnonzero(pc.binary_length(split_texts.values).to_numpy())
        encoded = split_texts.values.dictionary_encode()
        offsets = np.searchsorted(non_empty, split_texts.offsets.to_numpy())
        return cls(encoded.indices.to_numpy()[non_empty], offsets, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each piece that is stable across tasks."""
        return string_hashes(self.distinct)[self.ids]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each sequence's n-grams and their offsets.

    A sequence shorter than ``n`` produces one n-gram, and an empty one produces none. Uses a
    Rabin-Karp polynomial rolling hash followed by ``mix64``.
    """
    lengths = np.diff(offsets)
    # Zero-pad short sequences; values are incremented so they do not collide with the padding.
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    digits = np.add(values, 1, dtype=np.uint64)
    if padding.any():
        digits = np.insert(digits, np.repeat(offsets[1:], padding), 0)
    lengths = lengths + padding
    counts = np.maximum(lengths - n + 1, 0)
    is_valid_start = np.ones(len(digits), bool)
    is_valid_start[
        ranges(lengths_to_offsets(lengths)[:-1] + counts, lengths - counts)
    ] = False
    hashes = _rolling_hashes(digits, n)
    return mix64(hashes[is_valid_start[: len(hashes)]]), lengths_to_offsets(counts)


def _rolling_hashes(digits: np.ndarray, n: int) -> np.ndarray:
    """Compute the polynomial hash of each ``n``-digit window recursively from its two halves."""
    if n == 1:
        return digits
    half_hashes = _rolling_hashes(digits, n // 2)
    combined = half_hashes[: -(n // 2)] * np.uint64(
        pow(int(GOLDEN_RATIO_64), n // 2, 1 << 64)
    )
    combined += half_hashes[n // 2 :]
    return combined[:-1] * GOLDEN_RATIO_64 + digits[n - 1 :] if n % 2 else combined
