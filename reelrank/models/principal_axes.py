"""Dimensionality reduction with principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from reelrank import defaults
from reelrank.functions.matrices import to_matrix, to_vectors
from reelrank.functions.vectors import mean_vector
from reelrank.sources.small_tables import collect_matrix, matrix_to_table
from reelrank.sources.store import Commit, Snapshot

_TABLE = "principal_axes"


def _compute_scatter_matrix(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred embeddings, pre-aggregating per partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = to_matrix(batch["embedding"]) - mean
            scatter += centred.T @ centred
        yield pa.record_batch(
            {"entry": np.arange(scatter.size), "part": scatter.ravel()}
        )

    partial_sums = df.select("embedding").mapInArrow(
        aggregate_partition, "entry BIGINT, part DOUBLE"
    )
    sums = (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("entry")
    )
    return sums["sum"].to_numpy().reshape(len(mean), len(mean))


@dataclass(frozen=True)
class PrincipalAxes:
    """PCA model: a ``mean`` vector and orthonormal ``axes``, one per row by descending variance."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, num_components: int, dimension: int = defaults.DIMENSION
    ) -> PrincipalAxes:
        """Fit the top ``num_components`` principal axes on rows with a valid ``embedding``."""
        row_count, mean = df.agg(
            count("*"), mean_vector("embedding", dimension)
        ).first()
        if row_count < 2:
            return cls(
                np.array(mean) if row_count else np.zeros(dimension),
                np.eye(num_components, dimension),
            )
        mean = np.array(mean)
        axes = np.linalg.eigh(_compute_scatter_matrix(df, mean)).eigenvectors.T[::-1]
        return cls(mean, axes[:num_components])

    def save(self, commit: Commit) -> None:
        """Save the mean as row 0, followed by the axes."""
        commit.replace(
            _TABLE, matrix_to_table(commit.spark, np.vstack([self.mean, self.axes]))
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> PrincipalAxes:
        """Load the saved model, so queries can be projected into the same space as the catalog."""
        matrix = collect_matrix(snapshot.read(_TABLE))
        return cls(matrix[0], matrix[1:])

    def reduce(self, df: DataFrame) -> DataFrame:
        """Add the projection (``reduced``) and squared reconstruction error (``residual_sq``)."""

        @arrow_udf("reduced ARRAY<DOUBLE>, residual_sq DOUBLE")
        def project(embedding: pa.Array) -> pa.Array:
            centred = to_matrix(embedding) - self.mean
            reduced = centred @ self.axes.T
            residual_sq = np.square(centred - reduced @ self.axes).sum(axis=1)
            fields = [to_vectors(reduced), pa.array(residual_sq)]
            return pa.StructArray.from_arrays(fields, names=["reduced", "residual_sq"])

        return df.withColumn("parts", project("embedding")).select(
            *df.columns, "parts.*"
        )
