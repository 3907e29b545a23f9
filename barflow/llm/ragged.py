"""Ragged array utilities. Sequence i is stored as ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FINALISER_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap byte sequences in an Arrow binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _FINALISER_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _FINALISER_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed
