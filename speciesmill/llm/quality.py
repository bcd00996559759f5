"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates and produces sparse weights.
Shards of the training set are trained in parallel, and their optimizer states are averaged after each epoch.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from speciesmill.errors import require_positive
from speciesmill.llm.batches import iter_chunks, make_scalar_udf
from speciesmill.llm.corpus import utf8
from speciesmill.session import cached, map_batches

# Match words, symbol runs and newlines. Case is preserved, as all-caps text and stray symbols often signal low quality.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+|\n")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEAT_TOKEN_HASH = xxh3_64_intdigest(b"")
_BIAS_INDEX = 0


@dataclass(frozen=True)
class NgramHasher:
    """Hash n-grams of up to `longest` tokens into 2 ** bits buckets and L2-normalise the counts.

    A token equal to the previous one is replaced with a repeat marker, so repetition looks the same for every word.
    """

    longest: int = 2
    bits: int = 18

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector as unique indices and values. Index 0 is the bias term, which is always 1."""
        tokens = np.fromiter(
            map(xxh3_64_intdigest, _TOKEN_PATTERN.findall(text)), np.uint64
        )
        tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_TOKEN_HASH
        ngrams = [tokens]
        for offset in range(1, self.longest):
            ngrams.append(ngrams[-1][:-1] * _HASH_MULTIPLIER + tokens[offset:])
        buckets = (np.concatenate(ngrams) >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        return np.append(_BIAS_INDEX, indices + 1), np.append(
            1.0, counts / math.sqrt(max(counts @ counts, 1))
        )

    @property
    def size(self) -> int:
        return 2**self.bits + 1


@dataclass(frozen=True)
class FtrlOptimizer:
    """The FTRL-Proximal update rule. Its two state rows sum the adjusted gradients (z) and squared gradients (n)."""

    rate: float = 4.0
    smoothing: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    features: NgramHasher
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        indices, values = self.features.of(text)
        return _sigmoid(self.weights[indices] @ values)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 3,
    shards: int = 4,
    features: NgramHasher = NgramHasher(),
    rule: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Fit the model to the texts of `docs` whose doc_id has a label of 0 or 1 in `labels`.

    At most `max_examples` labelled ids are sampled by hash, which bounds the broadcast size and the training data per
    task. Other label values, null labels and null ids are ignored. An id with several labels gets their mean, and an id
    with several texts counts once, using the minimum text. Null text is treated as empty. With no training examples,
    every text scores 0.5. The model is independent of row order and partitioning.
    """
    require_positive(max_examples=max_examples, epochs=epochs, shards=shards)
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
    )
    doc_ids_df = docs.select("doc_id").distinct()
    labelled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(doc_ids_df, "doc_id")
    )
    sample_df = (
        labelled_df.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", utf8().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    train_df = (
        texts_df.groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(shards, F.pmod("draw", F.lit(shards)).cast("int"))
        .sortWithinPartitions("draw")
    )
    state = np.zeros((2, features.size))
    with cached(train_df):
        for _ in range(epochs):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
            train_epoch = partial(
                _train_shard, start=broadcast_state, features=features, rule=rule
            )
            deltas_df = map_batches(
                train_df, train_epoch, "place bigint, pull double, squares double"
            )
            totals_df = deltas_df.groupBy("place").agg(
                F.sum("pull").alias("pull"), F.sum("squares").alias("squares")
            )
            indices, *delta_sums = (
                column.to_numpy() for column in totals_df.toArrow().columns
            )
            state = state.copy()
            state[:, indices] += np.stack(delta_sums) / shards
            broadcast_state.unpersist()
    return QualityModel(features, rule.weights(state))


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 to every row, including duplicates, based only on its full text.

    Null text is treated as empty and scored by the bias term alone. An existing `output_col` column is overwritten.
    Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        output_col,
        make_scalar_udf(
            docs.sparkSession, lambda: broadcast_model.value.score, "double"
        )(utf8()),
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    features: NgramHasher,
    rule: FtrlOptimizer,
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for chunk in iter_chunks(batches):
        for text, label in zip(chunk["text"].to_pylist(), chunk["label"].to_pylist()):
            rule.learn(state, *features.of(text), label)
    delta_z, delta_n = state - start.value
    indices = np.flatnonzero(delta_z)
    yield pa.record_batch(
        {"place": indices, "pull": delta_z[indices], "squares": delta_n[indices]}
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
