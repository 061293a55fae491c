"""A local text encoder trained to approximate the external embedding service."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    lit,
    pmod,
    transform,
)

from reelrank import defaults
from reelrank.functions.fields import tokenize, video_text
from reelrank.functions.matrices import (
    grouped_sums,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from reelrank.functions.vectors import mean_vector
from reelrank.operators.admission import filter_nonzero_embeddings
from reelrank.operators.skew import spread
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Commit, Snapshot, Table

# Default number of buckets (slots) for feature hashing. Colliding tokens share a vector. The
# model is broadcast and takes 256 bytes per non-empty bucket.
NUM_HASH_BUCKETS = 2**18

WORD_VECTORS_TABLE = Table("word_vectors", "slot INT, vector ARRAY<FLOAT>")

_NUM_EPOCHS = 4
# Regularization strength. Shrinks the updates for rare tokens towards zero.
_SHRINKAGE = 0.1


def _word_slots(text: Column, num_buckets: int) -> Column:
    tokens = coalesce(tokenize(text), array())
    return array_distinct(
        transform(tokens, lambda token: pmod(F.hash(token), lit(num_buckets)))
    )


class _Weights(NamedTuple):
    """The ``mean`` training embedding and ``vectors`` for the sorted ``slots`` seen in training."""

    mean: np.ndarray
    slots: np.ndarray
    vectors: np.ndarray

    def predict(self, texts: pa.ListArray) -> np.ndarray:
        buckets = texts.flatten().to_numpy()
        text_indices = pc.list_parent_indices(texts).to_numpy()
        in_vocabulary = np.isin(buckets, self.slots)
        vector_indices = np.searchsorted(self.slots, buckets[in_vocabulary])
        sums = grouped_sums(
            text_indices[in_vocabulary], len(texts), self.vectors, vector_indices
        )
        return (
            self.mean + sums / np.maximum(texts.value_lengths().to_numpy(), 1)[:, None]
        )

    def word_errors(self, examples: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each bucket's total weight (``mass``) and weighted mean ``error`` in a batch."""
        texts = examples["words"]
        errors = normalize_rows(to_matrix(examples["embedding"])) - self.predict(texts)
        inverse_lengths = 1 / np.maximum(texts.value_lengths().to_numpy(), 1)
        text_indices = pc.list_parent_indices(texts).to_numpy()
        buckets, bucket_indices = np.unique(
            texts.flatten().to_numpy(), return_inverse=True
        )
        total_weight = np.bincount(
            bucket_indices, inverse_lengths[text_indices]
        ).astype(float)
        sums = grouped_sums(
            bucket_indices,
            len(buckets),
            errors * inverse_lengths[:, None],
            text_indices,
        )
        mean_error = to_vectors(sums / total_weight[:, None])
        return pa.record_batch(
            {"slot": buckets, "mass": total_weight, "error": mean_error}
        )


def _train_epoch(weights: _Weights, examples: DataFrame) -> _Weights:
    """Run one epoch, updating each token vector by the mean error of the texts containing it."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(tuple(weights))
    dimension = len(weights.mean)

    def compute_bucket_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(_Weights(*broadcast_weights.value).word_errors, batches)

    bucket_errors = (
        examples.mapInArrow(
            compute_bucket_errors, "slot INT, mass DOUBLE, error ARRAY<DOUBLE>"
        )
        .groupBy("slot")
        .agg(
            F.sum("mass").alias("mass"),
            mean_vector("error", dimension, "mass").alias("error"),
        )
        .toArrow()
        .sort_by("slot")
    )
    buckets = bucket_errors["slot"].to_numpy()
    total_weight = bucket_errors["mass"].to_numpy()[:, None]
    vectors = (
        to_matrix(bucket_errors["error"]).reshape(-1, dimension)
        * total_weight
        / (total_weight + _SHRINKAGE)
    )
    vectors[np.searchsorted(buckets, weights.slots)] += weights.vectors
    return _Weights(weights.mean, buckets, vectors.astype(np.float32))


class LocalEncoder:
    """Encodes text as the mean training embedding plus the average of its token vectors.

    ``name`` includes a hash of the weights, so vectors from different models are never mixed.
    """

    tie_decimals = None

    def __init__(self, spark: SparkSession, weights: _Weights, word_slots: int) -> None:
        digest = hashlib.sha256(
            weights.mean.tobytes() + weights.vectors.tobytes()
        ).hexdigest()
        self.name = f"local-{digest[:12]}"
        self.dimension = len(weights.mean)
        self.mean = weights.mean
        self._weights = weights
        self._word_slots = word_slots
        self._shared = spark.sparkContext.broadcast(tuple(weights))

    @classmethod
    def fit(
        cls,
        videos: DataFrame,
        dimension: int = defaults.DIMENSION,
        word_slots: int = NUM_HASH_BUCKETS,
    ) -> LocalEncoder | None:
        """Fit on videos with a valid, non-zero embedding. Return None if there are none."""
        token_buckets = _word_slots(video_text(), word_slots).alias("words")
        examples = materialize(
            spread(filter_nonzero_embeddings(videos, dimension)).select(
                token_buckets, "embedding"
            )
        )
        count, mean = examples.agg(
            F.count("*"), mean_vector("embedding", dimension)
        ).first()
        if not count:
            return None
        weights = _Weights(
            np.array(mean), np.empty(0, np.int32), np.empty((0, dimension))
        )
        for _ in range(_NUM_EPOCHS):
            weights = _train_epoch(weights, examples)
        return cls(videos.sparkSession, weights, word_slots)

    def encode(self, text: Column) -> Column:
        """Return a unit vector for every text, including empty ones."""
        broadcast_weights = self._shared

        @arrow_udf("array<float>")
        def predict(texts: pa.Array) -> pa.Array:
            vectors = _Weights(*broadcast_weights.value).predict(texts)
            vectors[~vectors.any(axis=1), 0] = 1.0
            return to_vectors(normalize_rows(vectors).astype(np.float32))

        return predict(_word_slots(text, self._word_slots))

    def save(self, commit: Commit) -> None:
        """Save the word vectors, mean embedding and bucket count."""
        word_vectors = pa.table(
            {"slot": self._weights.slots, "vector": to_vectors(self._weights.vectors)}
        )
        commit.replace(WORD_VECTORS_TABLE, commit.spark.createDataFrame(word_vectors))
        commit.properties.update(
            mean_embedding=self.mean.tolist(), word_slots=self._word_slots
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> LocalEncoder:
        """Load the encoder from a snapshot."""
        mean = np.array(snapshot.properties["mean_embedding"])
        word_vectors = snapshot.read(WORD_VECTORS_TABLE).toArrow().sort_by("slot")
        vectors = (
            to_matrix(word_vectors["vector"]).reshape(-1, len(mean)).astype(np.float32)
        )
        weights = _Weights(mean, word_vectors["slot"].to_numpy(), vectors)
        return cls(snapshot.spark, weights, snapshot.properties["word_slots"])
