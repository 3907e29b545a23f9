"""A logistic regression on hashed word and character n-grams, with calibrated probabilities.

A text's features are the relative frequencies of its word unigrams, word bigrams and character
1- to 3-grams, hashed into a fixed number of buckets. The model is therefore one megabyte for any
corpus, and scoring a text only requires averaging the bucket weights for each n-gram type.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from barflow.llm.ragged import (
    GOLDEN_RATIO_64,
    as_lists,
    as_structs,
    segment_ids,
    mix64,
    segment_sums,
)
from barflow.llm.text import Pieces, code_points, apply_text_kernel
from barflow.sources.scratch import checkpoint_to_parquet, working_data

log = logging.getLogger(__name__)

BUCKET_BITS = 18
MAX_CHAR_NGRAM = 3

# Every Nth example is held out from training and used for calibration.
_HOLD_OUT_EVERY = 4
_EPOCHS = 4
_LEARNING_RATE = 20.0

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Per-bucket weights and a bias, with calibration already applied."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: Pieces) -> np.ndarray:
        """Return the positive-class probability of each text, given the texts and their words."""
        margins = np.full(len(texts), self.bias)
        for buckets, offsets in _hash_ngrams(texts, words):
            weight_sums = segment_sums(self.weights.take(buckets), offsets, np.float32)
            margins += weight_sums / np.maximum(np.diff(offsets), 1)
        return _sigmoid(margins)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, 0 or 1).

    Whole texts are sampled in order of their id hash, up to ``max_rows`` texts and ``max_bytes``
    in total. Texts larger than 1/16 of ``max_bytes`` are skipped. The sample is deterministic,
    and no other data is collected to the driver.

    Null ids, null or conflicting labels and labels without a matching document are dropped, and
    duplicate rows count once. If either class has no examples, the model predicts the smoothed
    positive rate for every text, which is 0.5 for an empty sample.
    """
    examples, targets = _collect_training_sample(
        docs, labels, label_col, max_rows, max_bytes
    )
    if len(set(targets)) < 2:
        odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(odds)))

    # Stratified split; a class too small to split is used for both training and calibration.
    by_class = [np.flatnonzero(targets == target) for target in (0, 1)]
    holdouts = [rows[_HOLD_OUT_EVERY - 1 :: _HOLD_OUT_EVERY] for rows in by_class]
    train_idx = np.setdiff1d(np.arange(len(targets)), np.concatenate(holdouts))
    holdout_idx = np.concatenate(
        [h if len(h) else rows for h, rows in zip(holdouts, by_class)]
    )

    weights = _fit_logistic_regression(
        [examples[i] for i in train_idx], targets[train_idx]
    )
    margins = np.array([weights[examples[i][0]] @ examples[i][1] for i in holdout_idx])
    slope, bias = platt_scaling(margins, targets[holdout_idx])
    accuracy = np.mean((slope * margins + bias >= 0) == targets[holdout_idx])
    log.info("Fitted on %d texts; held-out accuracy %.3f", len(train_idx), accuracy)
    return QualityModel((slope * weights).astype(np.float32), bias)


def platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log odds (Platt, 1999).

    The 0/1 targets are Laplace-smoothed, which keeps the slope finite when the margins perfectly
    separate the classes.
    """
    positives = targets.sum()
    negatives = len(targets) - targets.sum()
    soft_targets = np.where(
        targets == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack((margins, np.ones(len(margins))))

    def loss(params: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ params) - soft_targets * (design @ params)
        )

    params = np.zeros(2)
    while True:
        probs = _sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design
        newton_step = np.linalg.pinv(hessian) @ design.T @ (soft_targets - probs)
        best_params = min(
            (params + newton_step / 2**halvings for halvings in range(10)), key=loss
        )
        if not loss(best_params) < loss(params) - 1e-10:
            return float(params[0]), float(params[1])
        params = best_params


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit_logistic_regression(
    examples: list[Example], targets: np.ndarray
) -> np.ndarray:
    """Minimise log loss with SGD, using seeded shuffling and linear learning rate decay."""
    weights = np.zeros(1 << BUCKET_BITS)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for i, lr in zip(order, np.linspace(_LEARNING_RATE, 0, len(order), endpoint=False)):
        buckets, freqs = examples[i]
        active_weights = weights.take(buckets)
        error = targets[i] - _sigmoid(active_weights @ freqs)
        # Very short texts have large feature values; damp the update to avoid overshooting.
        weights[buckets] = (
            active_weights + lr * error / (1 + lr * (freqs @ freqs) / 4) * freqs
        )
    return weights


def _hash_ngrams(
    texts: pa.Array, words: Pieces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one ragged array per n-gram type, holding the hash bucket of every occurrence."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = GOLDEN_RATIO_64
    # Hash bigrams by the difference of their word hashes, so all doubled words share one bucket.
    for ngrams in (hashes, mix64(hashes - prev_hashes)):
        yield (ngrams >> (64 - BUCKET_BITS)).view(np.int64), words.offsets

    # Pad every text with newlines so that n-grams never span two texts.
    padding = MAX_CHAR_NGRAM - 1
    chars, offsets = code_points(texts)
    chars = np.insert(chars, np.repeat(offsets, padding), ord("\n"))
    offsets = offsets + padding * np.arange(len(offsets))
    ngrams = np.ones(offsets[-1], np.uint32)
    for n in range(MAX_CHAR_NGRAM):
        ngrams += chars[n : n + len(ngrams)]
        ngrams *= np.uint32(GOLDEN_RATIO_64 >> 32)
        yield ngrams >> (32 - BUCKET_BITS), offsets


def _extract_features(texts: pa.Array) -> pa.StructArray:
    keys, freqs = [], []
    for buckets, offsets in _hash_ngrams(texts, Pieces.words(texts)):
        counts = np.diff(offsets)
        keys.append((segment_ids(counts) << BUCKET_BITS) | buckets)
        freqs.append(1 / np.repeat(counts, counts))
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)
    return as_structs(
        buckets=as_lists((keys % (1 << BUCKET_BITS)).astype(np.int32), offsets),
        shares=as_lists(
            np.bincount(inverse, np.concatenate(freqs)).astype(np.float32), offsets
        ),
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[list[Example], np.ndarray]:
    target = col(label_col).cast("int")
    sort_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(target.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(target).alias("target"), F.max(target).alias("highest"))
        .filter("target = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sort_key, "doc_id")
        .limit(max_rows)
    )
    size = coalesce(octet_length("text"), lit(0))
    with working_data():
        sample = checkpoint_to_parquet(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .filter(size <= max_bytes // 16)
            .groupBy(sort_key.alias("turn"))
            .agg(F.min("text").alias("text"), F.min("target").alias("target"))
            .withColumn("size", size)
        )
        sizes = sorted(sample.select("turn", "size").collect())
        running_totals = accumulate(row.size for row in sizes)
        selected_keys = [
            row.turn for row, total in zip(sizes, running_totals) if total <= max_bytes
        ]
        features = apply_text_kernel(
            _extract_features,
            "text",
            "struct<buckets: array<int>, shares: array<float>>",
        )
        capped_sample = sample.filter(col("turn") <= max(selected_keys, default=None))
        table = capped_sample.select(
            "turn", "target", features.alias("features")
        ).toArrow()

    examples = []
    for chunk in table["features"].chunks:
        buckets, freqs = (field.values.to_numpy() for field in chunk.flatten())
        spans = pairwise(chunk.field("buckets").offsets.to_numpy())
        examples += [(buckets[start:end], freqs[start:end]) for start, end in spans]
    order = np.argsort(table["turn"].to_numpy())
    return [examples[i] for i in order], table["target"].to_numpy()[order]
