"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` characters is hashed, and the minimum of every ``window`` consecutive hashes
is selected with its position, taking the rightmost on ties. Two texts that share a substring of
``gram + window - 1`` characters therefore share a hash, at the same offset within that substring.
About ``2 / (window + 1)`` of the hashes are selected.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_union, size, when

from barflow.llm.ragged import as_lists, as_structs, ranges
from barflow.llm.text import code_points, ngram_hashes, apply_text_kernel

FINGERPRINT_SCHEMA = (
    "struct<hashes: array<bigint>, positions: array<int>, digest: string>"
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def fingerprint(text: Column | str, gram: int = 16, window: int = 25) -> Column:
    """Return each text's selected ``hashes``, their ``positions`` and a hex ``digest`` of both.

    Positions are ascending, 0-based code point offsets. A text with fewer than ``window`` n-grams
    is one window, a text shorter than ``gram`` is one n-gram, and null or empty text has no hashes.
    Equal texts have equal fingerprints. No shuffle is required.
    """
    if min(gram, window) < 1:
        raise ValueError("gram and window must be at least 1")
    return apply_text_kernel(partial(_winnow, gram, window), text, FINGERPRINT_SCHEMA)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return when(left["digest"] == right["digest"], 1.0).otherwise(
        intersection_size / union_size
    )


def _winnow(gram: int, window: int, texts: pa.Array) -> pa.StructArray:
    hashes, offsets = ngram_hashes(*code_points(texts), gram)
    selected = _window_min_positions(hashes, offsets, window)
    bounds = np.searchsorted(selected, offsets)
    hashes = hashes[selected].astype("<i8")
    positions = (selected - np.repeat(offsets[:-1], np.diff(bounds))).astype("<i4")
    digests = [
        hashlib.sha256(
            hashes[start:end].tobytes() + positions[start:end].tobytes()
        ).hexdigest()
        for start, end in pairwise(bounds)
    ]
    return as_structs(
        hashes=as_lists(hashes, bounds),
        positions=as_lists(positions, bounds),
        digest=pa.array(digests, pa.string()),
    )


def _window_min_positions(
    hashes: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted positions of the sliding-window minima within each hash sequence."""
    # Rank hashes by their upper 32 bits. The lower 32 count down, so ties go to the rightmost.
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    minima, width = keys, 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    lengths = np.diff(offsets)
    starts = offsets[:-1][lengths > 0]
    lengths = lengths[lengths > 0]
    n_windows = np.maximum(lengths - window + 1, 0)
    is_new_min = np.ones(len(keys), bool)
    is_new_min[1 : len(minima)] = minima[1:] != minima[:-1]
    is_new_min[starts] = True
    is_new_min[ranges(starts + n_windows, lengths - n_windows)] = False
    short_text_minima = np.minimum.reduceat(keys, starts)[n_windows == 0]
    selected_keys = np.concatenate(
        (minima.compress(is_new_min[: len(minima)]), short_text_minima)
    )
    return np.sort(~selected_keys & _LOW_32_BITS_MASK).astype(np.int64)
