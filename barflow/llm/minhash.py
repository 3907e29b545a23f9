"""Word shingling, b-bit MinHash sketches (Li and König, 2010) and exact Jaccard similarity."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from barflow.llm.ragged import (
    GOLDEN_RATIO_64,
    as_lists,
    as_structs,
    lengths_to_offsets,
    mix64,
    segment_sums,
)
from barflow.llm.text import SLICE_BYTES, Pieces, ngram_hashes, apply_text_kernel

SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, bits: array<bigint>>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lower-casing. A shorter text yields a single shingle, and a text with no words yields an empty
    set. Shingles are compared by 64-bit hash. Two texts are near duplicates if the Jaccard
    similarity of their shingle sets is at least ``threshold``.

    Two filters run before the exact comparison: a pair must match in ``bands_needed`` bands, and
    its estimated similarity must reach ``lowest_estimate``. Each has a false negative rate below
    ``miss_rate`` for a pair exactly at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_minima: int = 256
    low_bits: int = 2
    n_bands: int = 40
    band_rows: int = 4
    miss_rate: float = 5e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.low_bits) < 1:
            raise ValueError(
                "threshold must be in (0, 1], shingle_words and low_bits at least 1"
            )
        if self.n_minima % 64 or self.n_bands * self.band_rows > self.n_minima:
            raise ValueError("n_minima must be a multiple of 64 that covers all bands")
        if not self.bands_needed:
            raise ValueError(
                "These bands miss too many pairs: take more bands or shorter ones"
            )

    @property
    def bands_needed(self) -> int:
        """The minimum number of matching LSH bands for a candidate pair."""
        return self._fewest_successes(self.n_bands, self.threshold**self.band_rows)

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a pair is rejected without reading its texts."""
        match_probability = self._chance + (1 - self._chance) * self.threshold
        return self._corrected(self._fewest_successes(self.n_minima, match_probability))

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's shingle count, shingle set ``digest``, band keys and packed low ``bits``."""
        return apply_text_kernel(self._sketch, text, SKETCH_SCHEMA, 2 * SLICE_BYTES)

    def estimates(self, bits: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one b-bit signature and each of ``other_bits``."""
        planes = (other_bits ^ bits).reshape(
            len(other_bits), self.low_bits, self.n_minima // 64
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1, dtype=int
        )
        return self._corrected(self.n_minima - n_mismatches)

    def are_alike(
        self, shingles: np.ndarray, other_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity with each of ``other_sets`` meets the threshold.

        All sets must be non-empty.
        """
        offsets = lengths_to_offsets([len(other) for other in other_sets])
        flattened = np.concatenate(other_sets)
        intersection_sizes = segment_sums(
            shingles[shingles[:-1].searchsorted(flattened)] == flattened, offsets
        )
        union_sizes = len(shingles) + np.diff(offsets) - intersection_sizes
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= threshold.numerator * union_sizes
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as a sorted array of hashes."""
        words = Pieces.words(pc.ascii_lower(texts))
        shingles, offsets = ngram_hashes(
            words.hashes(), words.offsets, self.shingle_words
        )
        return [_distinct(shingles[start:end]) for start, end in pairwise(offsets)]

    @property
    def _chance(self) -> float:
        """The probability that the low bits of two different MinHash values collide."""
        return 0.5**self.low_bits

    def _corrected(self, n_matches):
        return (n_matches / self.n_minima - self._chance) / (1 - self._chance)

    def _fewest_successes(self, trials: int, p: float) -> int:
        """Return the largest k with P(X < k) <= ``miss_rate``, where X ~ Binomial(trials, p)."""
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = self._minima(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes)[:-1][sizes > 0]
        )
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]

        def to_list_array(rows: np.ndarray) -> pa.ListArray:
            return as_lists(
                rows.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * rows.shape[1]),
            )

        return as_structs(
            n_shingles=sizes,
            digest=pa.array(digests, pa.binary()),
            bands=to_list_array(self._band_keys(signatures)),
            bits=to_list_array(self._packed(signatures)),
        )

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set. Each permutation multiplies by an odd number.

        The minima are rehashed because a product's low bits are correlated across permutations.
        """
        values = shingles.astype(np.uint32)
        multipliers = _generate_seeds(self.n_minima).astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        return mix64(np.stack(minima, axis=1, dtype=np.uint64))

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = _generate_seeds(self.n_bands)
        for row in range(self.band_rows):
            keys = mix64(
                keys + signatures[:, row * self.n_bands : (row + 1) * self.n_bands]
            )
        return keys

    def _packed(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature's low bits into 64-bit words by bit plane, lowest bit first."""
        planes = np.hstack([(signatures >> bit) & 1 for bit in range(self.low_bits)])
        return np.packbits(planes.astype(bool), axis=1).view(np.uint64)


def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
