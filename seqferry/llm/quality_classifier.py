"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The updates are FTRL-Proximal (McMahan et al., KDD 2013). The labelled sample is hash-partitioned into folds. In each
epoch, tasks train on every fold from the same initial state, and the resulting states are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from seqferry.llm.words import (
    TokenizedTexts,
    map_text_batches,
    splitmix64,
    rolling_hashes,
)
from seqferry.session import materialize

ROWS_PER_FOLD = 4000
_BIAS_INDEX = 0

# Byte classes for word shape features: lowercase, uppercase, digit and non-ASCII bytes each map to a single symbol.
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _CHAR_SHAPE_TABLE[_first : _last + 1] = _first


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled training sample, which is selected by id hash."""

    max_rows: int = 24_000
    feature_bits: int = 18
    longest_ngram: int = 2
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001


def _extract_ngram_features(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and value of each n-gram and bias term. N-grams are scaled by 1 / word count.

    Besides word n-grams, the features include n-grams of word shapes: the class of a word's first and last byte, and
    whether it repeats the previous word. These help the model generalise to out-of-vocabulary words.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_text_indices = words.owners()
    bigram_starts = words.window_starts(2)
    shapes = (
        _CHAR_SHAPE_TABLE[words.data[words.starts]] << 8
        | _CHAR_SHAPE_TABLE[words.data[words.starts + words.lengths - 1]]
    )
    shapes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] |= (
        1 << 16
    )

    text_indices = [np.arange(len(texts))]
    features = [np.full(len(texts), _BIAS_INDEX)]
    for width in range(1, training.longest_ngram + 1):
        starts = words.window_starts(width)
        for tokens in (hashes, splitmix64(shapes)):
            hashed = rolling_hashes(tokens, width)[starts] >> 64 - training.feature_bits
            features.append(np.maximum(hashed.view(np.int64), _BIAS_INDEX + 1))
            text_indices.append(word_text_indices[starts])
    text_indices = np.concatenate(text_indices)
    values = (1 / np.maximum(words.counts, 1))[text_indices]
    values[: len(texts)] = 1
    return text_indices, np.concatenate(features), values


def _to_sparse_vectors(texts: pa.Array, training: TrainingConfig) -> pa.Array:
    text_indices, features, values = _extract_ngram_features(texts, training)
    unique_keys, inverse = np.unique(
        text_indices << training.feature_bits | features, return_inverse=True
    )
    offsets = np.searchsorted(
        unique_keys >> training.feature_bits, np.arange(len(texts) + 1)
    )
    columns = [
        (unique_keys % (1 << training.feature_bits)).astype(np.int32),
        np.bincount(inverse, values).astype(np.float32),
    ]
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Minimise the regularised loss so far, given sums of adjusted gradients ``z`` and of squared gradients ``n``."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
    return -thresholded_z / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    for batch in batches:
        features = batch["features"].values.to_numpy()
        values = batch["values"].values.to_numpy()
        spans = pairwise(batch["features"].offsets.to_pylist())
        for fold, label, (start, end) in zip(
            batch["fold"].to_pylist(), batch["label"].to_pylist(), spans
        ):
            yield fold, label, features[start:end].astype(np.intp), values[start:end]


def _train_folds(
    batches: Iterator[pa.RecordBatch], start: np.ndarray, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    for fold, examples in groupby(_iter_examples(batches), itemgetter(0)):
        z, n = state = start.copy()
        for _, label, features, values in examples:
            n_old = n[features]
            weights = _compute_ftrl_weights(z[features], n_old, training)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[features] = n_new = n_old + gradient**2
            z[features] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
            )
        yield pa.record_batch({"fold": [fold], "state": [state.tobytes()]})


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    training: TrainingConfig

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_ngram_features(texts, self.training)
        return pa.array(
            _sigmoid(np.bincount(text_indices, self.weights[features] * values))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, from a sparse dot product that depends only on the full text.

        Null and empty texts are scored from the bias alone. Rows are scored independently, without a shuffle, so
        duplicate rows, null ids and other columns are preserved. An existing ``score`` column is replaced.
        """
        return docs.withColumn("score", map_text_batches(self._scores, "double"))


def _prepare_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    labels_by_doc = (
        labels.select("doc_id", col("label").cast("double")).dropna().groupBy("doc_id")
    )
    hashed_labels = labels_by_doc.agg(avg("label").alias("label")).withColumn(
        "lot", xxhash64("doc_id")
    )
    sample = materialize(hashed_labels.orderBy("lot").limit(training.max_rows))
    n_folds = max(1, math.ceil(sample.count() / ROWS_PER_FOLD))

    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = labelled.groupBy("lot", "label").agg(F.min("text").alias("text"))
    with_folds = texts.withColumn("fold", pmod("lot", lit(n_folds)))
    partitioned = with_folds.repartition("fold").sortWithinPartitions("fold", "lot")
    vector = map_text_batches(
        partial(_to_sparse_vectors, training=training),
        "struct<features: array<int>, values: array<float>>",
    )
    return materialize(
        partitioned.withColumn("vector", vector).select("fold", "label", "vector.*")
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the binary ``label`` that ``labels`` assigns to a ``doc_id``. Training is deterministic.

    Null labels, null ids and labels without a document are skipped. An id with several labels uses their mean, and
    one with several texts uses the first in sort order. Null and empty texts update only the bias, and long texts
    carry no extra weight. With no training examples, all scores are 0.5. Other columns are ignored.
    """
    examples = _prepare_training_data(docs, labels, training)
    state = np.zeros((2, 1 << training.feature_bits))
    for _ in range(training.epochs):
        train_epoch = partial(_train_folds, start=state, training=training)
        # Safe to collect: each fold returns one fixed-size state, and ``max_rows`` bounds the number of folds.
        if fold_states := sorted(
            examples.mapInArrow(train_epoch, "fold bigint, state binary").collect()
        ):
            state = np.mean(
                [np.frombuffer(row.state).reshape(state.shape) for row in fold_states],
                axis=0,
            )
    return QualityModel(_compute_ftrl_weights(*state, training), training)
