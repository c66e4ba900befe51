"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Every feature has a weight and a short vector of latent factors, and each pairwise interaction is the dot
product of the two vectors. All interactions can be computed in linear time, since their sum is half of

    (sum of x * v) ** 2 - sum of (x * v) ** 2

The model is trained on shards of the examples in parallel, and the parameters are averaged after each
pass. Scoring needs no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.frames import sample_at_most, sanitize_text
from dimhistory.llm.ragged import (
    unpack_lists,
    offsets_to_row_indices,
    unpack_texts,
    hash_words,
)
from dimhistory.llm.workers import with_arrow_columns, ship_library
from dimhistory.operators.skew import broadcast_if_small

# Character classes whose relative byte frequencies in a text are used as features.
CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&|<>",
    "\n",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in CHAR_CLASSES] for byte in range(256)], np.float64
)
NUM_TEXT_STATS = len(CHAR_CLASSES) + 5

SHARD_EXAMPLES = 2_500
BATCH_SIZE = 64
STEPS_PER_PASS = 60
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``size`` rows."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.size)


@dataclass(frozen=True)
class QualityModel:
    """``parameters`` has one column per feature: its weight, then its factors. Feature 0 is the bias (always 1).

    The text statistics come next. Words and ``metadata`` column values are hashed into the remaining features.
    """

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def features(self, texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
        num_docs = len(texts)
        buckets = self.parameters.shape[1] - NUM_TEXT_STATS - 1
        hashes, offsets = hash_words(texts)
        word_rows = offsets_to_row_indices(offsets)
        word_counts = np.maximum(np.diff(offsets), 1)
        flat_indices, counts = np.unique(
            word_rows * buckets + (hashes % buckets).astype(np.int64),
            return_counts=True,
        )
        rows, word_buckets = np.divmod(flat_indices, buckets)
        term_freqs = counts / word_counts[rows]

        data, byte_offsets = unpack_texts(texts)
        byte_lengths = np.maximum(np.diff(byte_offsets), 1)
        class_counts = (
            np.array(
                [
                    np.bincount(text, minlength=256)
                    for text in np.split(data, byte_offsets[1:-1])
                ]
            )
            @ BYTE_CLASS_MATRIX
        )
        repeated_word_rows = word_rows[1:][
            (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
        ]
        dense = np.column_stack(
            [
                np.ones(num_docs),
                np.sqrt(class_counts / byte_lengths[:, None]),
                np.log(word_counts) / 10,
                np.log(byte_lengths / word_counts).clip(0, 4) / 4,
                np.bincount(rows, minlength=num_docs) / word_counts,
                np.sqrt(np.bincount(rows, term_freqs**2, num_docs)),
                np.sqrt(
                    np.bincount(repeated_word_rows, minlength=num_docs) / word_counts
                ),
            ]
        )
        tags, tag_offsets = unpack_lists(metadata)
        coo_parts = [
            (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
            (rows, word_buckets + NUM_TEXT_STATS + 1, np.sqrt(term_freqs)),
            (
                offsets_to_row_indices(tag_offsets),
                tags % buckets + NUM_TEXT_STATS + 1,
                np.ones(len(tags)),
            ),
        ]
        return SparseFeatures(num_docs, *map(np.concatenate, zip(*coo_parts)))

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its per-factor sums of ``x * v``."""
        logits = features.row_sums(
            self.parameters[0, features.columns] * features.values
        )
        sums, squares = [], 0
        for factor in self.parameters[1:]:
            terms = factor[features.columns] * features.values
            sums.append(features.row_sums(terms))
            squares += terms * terms
        return logits + (
            np.square(sums).sum(axis=0) - features.row_sums(squares)
        ) / 2, np.array(sums)

    def predict(self, texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        return [_sigmoid(self.forward(self.features(texts, metadata))[0])]

    def gradient(self, features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to every parameter."""
        logits, sums = self.forward(features)
        weight_grads = ((_sigmoid(logits) - labels) / features.size)[
            features.rows
        ] * features.values
        cross_terms = (
            sums[:, features.rows]
            - self.parameters[1:, features.columns] * features.values
        )
        num_features = self.parameters.shape[1]
        return np.array(
            [
                np.bincount(features.columns, grad, num_features)
                for grad in (weight_grads, *(weight_grads * cross_terms))
            ]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    buckets: int = 2**16,
    rank: int = 8,
    passes: int = 3,
) -> QualityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null in either are ignored, and
    multiple labels for one id are averaged. Each value of a ``metadata`` column of ``docs`` is a feature,
    including null. With no training examples, the model scores everything 0.5.
    """
    ship_library(docs.sparkSession)
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = materialize(sample_at_most(doc_labels, "doc_id", max_examples))
    num_shards = math.ceil(sampled_labels.count() / SHARD_EXAMPLES) or 1
    inputs = docs.select(
        "doc_id", sanitize_text().alias("text"), _hash_metadata(metadata).alias("tags")
    )
    examples = inputs.join(broadcast_if_small(sampled_labels), "doc_id").distinct()
    examples = materialize(examples.withColumn("draw", F.xxhash64(*examples.columns)))
    by_shard = (
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )

    initial_params = np.random.default_rng(0).normal(
        0, 0.01, (1 + rank, 1 + NUM_TEXT_STATS + buckets)
    )
    model = QualityModel(initial_params.astype(np.float32), tuple(metadata))
    for _ in range(passes):
        shard_params = sorted(
            by_shard.applyInArrow(
                _make_trainer(model), "shard bigint, parameters binary"
            ).collect()
        )
        if not shard_params:
            return replace(model, parameters=np.zeros_like(model.parameters))
        mean_params = np.mean(
            [np.frombuffer(parameters, np.float32) for _, parameters in shard_params],
            axis=0,
        )
        model = replace(model, parameters=mean_params.reshape(initial_params.shape))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full text has label 1.

    A null text is scored as empty. Rows are scored independently, so duplicates are kept and get the same score.
    """
    return with_arrow_columns(
        docs,
        model.predict,
        [sanitize_text(), _hash_metadata(model.metadata)],
        "score double",
    )


def _make_trainer(start: QualityModel):
    def train_shard(shard: pa.Table) -> pa.Table:
        """Run one AdaGrad pass over a shard, with a fixed number of steps regardless of shard size."""
        model = replace(start, parameters=start.parameters.copy())
        batches = shard.sort_by("draw").combine_chunks().to_batches(BATCH_SIZE)
        batches = [
            (model.features(batch["text"], batch["tags"]), batch["label"].to_numpy())
            for batch in batches
        ]
        parameters = model.parameters
        squared_grad_sum = np.full_like(model.parameters, 1e-3)
        for step in range(STEPS_PER_PASS):
            grad = (
                model.gradient(*batches[step % len(batches)]).astype(np.float32)
                + WEIGHT_DECAY * parameters
            )
            squared_grad_sum += grad * grad
            parameters -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [parameters.tobytes()]}
        )

    return train_shard


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    ).cast("array<bigint>")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
