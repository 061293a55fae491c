"""Compress vectors to one byte per subvector using product quantisation in exact integers.

Vectors are split into equal-length subvectors, and each subspace gets a codebook trained on all
vectors with Lloyd's algorithm (k-means). Each subvector's assigned centroid and exact distance are
persisted between iterations. If that centroid has not moved, no other unmoved centroid can have
become closer, so the subvector is compared with the moved centroids only. All other subvectors are
compared with every centroid.

Each iteration is a single scan and shuffles only partial sums the size of the codebooks. All sums
are integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    col,
    concat,
    conv,
    lit,
    posexplode,
    struct,
    substring,
)

from reelrank.functions.matrices import to_matrix, to_vectors
from reelrank.functions.vectors import is_finite
from reelrank.llm import arrays
from reelrank.operators.admission import infer_dimension
from reelrank.operators.skew import spread
from reelrank.sources.files import ManagedFolder
from reelrank.sources.scratch import new_scratch_path

_MAX_CENTROIDS = 256
_ASSIGNMENT_SCHEMA = (
    "point ARRAY<INT>, code BINARY, distances ARRAY<BIGINT>, sums ARRAY<BIGINT>"
)


def _to_fixed_point(vectors: pa.Array, scale: int) -> np.ndarray:
    """Multiply each component by ``scale`` and round down to an integer."""
    points = np.floor(to_matrix(vectors) * scale)
    if np.abs(points).max() > math.isqrt((2**63 - 1) // (4 * points.shape[1])):
        raise ValueError(
            f"squared distances would exceed 64 bits; choose a scale below {scale}"
        )
    return points.astype(np.int64)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid (lowest index on ties) and squared distance."""
    distances = np.square(entries).sum(axis=1) - 2 * (parts @ entries.T)
    return distances.argmin(axis=1), distances.min(axis=1) + np.square(parts).sum(
        axis=1
    )


def update_assignments(
    parts: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    best: np.ndarray,
) -> None:
    """Update the subvectors' ``codes`` and ``best`` distances in place after centroids move."""
    moved_indices = np.flatnonzero(moved)
    is_stale = moved[codes]
    if not len(moved_indices):
        return
    stable_rows = np.flatnonzero(~is_stale)
    codes[is_stale], best[is_stale] = _nearest(parts[is_stale], entries)
    nearest_moved, distance = _nearest(parts[stable_rows], entries[moved_indices])
    candidate = moved_indices[nearest_moved]
    current_distance = best[stable_rows]
    is_better = (distance < current_distance) | (
        (distance == current_distance) & (candidate < codes[stable_rows])
    )
    codes[stable_rows[is_better]], best[stable_rows[is_better]] = (
        candidate[is_better],
        distance[is_better],
    )


def _codes_to_binary(codes: np.ndarray) -> pa.Array:
    return arrays.Flat(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    ).to_binary()


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of ``1 / scale``.

    ``entries`` is indexed by subspace, centroid and component.
    """

    entries: np.ndarray
    scale: int

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code."""
        subvectors = (
            lit(codebook.tolist())[
                conv(F.hex(substring(code, position, 1)), 16, 10).cast("int")
            ]
            for position, codebook in enumerate(self.entries / self.scale, start=1)
        )
        return concat(*subvectors).cast("array<float>")


class QuantizedVectors(NamedTuple):
    """Product quantisation ``codes`` and the ``codebooks`` needed to decode them."""

    codes: DataFrame
    codebooks: Codebooks


def _assign_codes(
    state: DataFrame, codebooks: Codebooks, moved: np.ndarray
) -> DataFrame:
    """Compute each row's ``code`` and ``distances`` against ``codebooks``.

    The last row of each partition also holds the partition's ``sums``: for each centroid, the
    component-wise sum and the count of its subvectors. They are stored with the rows, so task
    retries are not double-counted.
    """
    n_subspaces, n_centroids, sub_dim = codebooks.entries.shape

    def assign_batch(batch: pa.RecordBatch, sums: np.ndarray) -> list[pa.Array]:
        shape = len(batch), n_subspaces
        if "code" in batch.column_names:
            points = (
                batch["point"]
                .flatten()
                .to_numpy()
                .astype(np.int64)
                .reshape(len(batch), -1)
            )
            codes = arrays.flatten(batch["code"]).data.reshape(shape).copy()
            distances = batch["distances"].flatten().to_numpy().reshape(shape).copy()
        else:
            points = _to_fixed_point(batch["embedding"], codebooks.scale)
            codes = np.zeros(shape, np.uint8)
            distances = np.zeros(shape, np.int64)
        for i, subvectors in enumerate(np.split(points, n_subspaces, axis=1)):
            update_assignments(
                subvectors, codebooks.entries[i], moved[i], codes[:, i], distances[:, i]
            )
            np.add.at(sums[i, :, :sub_dim], codes[:, i], subvectors)
            sums[i, :, sub_dim] += np.bincount(codes[:, i], minlength=n_centroids)
        point_column = to_vectors(points.astype(np.int32))
        return [
            batch["row"],
            point_column,
            _codes_to_binary(codes),
            to_vectors(distances),
        ]

    def with_sums(columns: list[pa.Array], sums: np.ndarray | None) -> pa.RecordBatch:
        sums_column = pa.array(
            [None] * (len(columns[0]) - 1) + [sums], pa.list_(pa.int64())
        )
        return pa.record_batch(
            [*columns, sums_column], ["row", "point", "code", "distances", "sums"]
        )

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_subspaces, n_centroids, sub_dim + 1), np.int64)
        pending = None
        for batch in filter(len, batches):
            if pending:
                yield with_sums(pending, None)
            pending = assign_batch(batch, sums)
        if pending:
            yield with_sums(pending, sums.ravel())

    return state.mapInArrow(
        assign_partition, f"{state.select('row').schema.toDDL()}, {_ASSIGNMENT_SCHEMA}"
    )


def _update_centroids(state: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Move each centroid to the floored mean of its subvectors; empty clusters are unchanged."""
    by_slot = state.select(posexplode("sums").alias("slot", "amount")).groupBy("slot")
    totals = by_slot.agg(
        F.sum(col("amount").cast("decimal(38, 0)")).alias("total")
    ).toArrow()
    sums = np.array(list(map(int, totals.sort_by("slot")["total"].to_pylist())), object)
    sums = sums.reshape(*codebooks.entries.shape[:2], -1)
    counts = sums[..., -1:]
    means = np.where(
        counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks.entries
    )
    return Codebooks(means.astype(np.int64), codebooks.scale)


def _train_codebooks(
    state: DataFrame, codebooks: Codebooks, rounds: int
) -> tuple[DataFrame, Codebooks]:
    """Run Lloyd's algorithm and return the final assignments and codebooks.

    At most two assignment checkpoints are on disk at a time.
    """
    spark = state.sparkSession
    scratch_path = new_scratch_path(state.sparkSession)
    moved = np.ones(codebooks.entries.shape[:2], bool)
    previous_folder = None
    for rounds_left in range(rounds, -1, -1):
        assigned = _assign_codes(state, codebooks, moved)
        folder = ManagedFolder(spark, scratch_path)
        assigned = assigned if rounds_left else assigned.drop("point", "sums")
        assigned.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        state = spark.read.schema(assigned.schema).parquet(folder.path)
        previous_folder = folder
        updated = _update_centroids(state, codebooks) if rounds_left else codebooks
        moved = (updated.entries != codebooks.entries).any(axis=2)
        codebooks = updated
        if not moved.any():
            break
    return state, codebooks


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = (),
) -> QuantizedVectors:
    """Train codebooks on all rows of ``vec_id`` and ``embedding``, and encode those rows.

    The output has ``vec_id``, the columns in ``keep``, a ``code`` of one byte per subvector and
    ``error``: the squared distance between the vector and its reconstruction, with both in integer
    units of ``1 / scale``. Centroids are initialised from the vectors with the lowest ids, and
    distance ties go to the lower centroid index.

    A row is dropped if its vector is null, has a null or non-finite component, or does not have the
    most common dimension among those divisible by ``parts``. During initialisation, null ids sort
    last and equal ids are ordered by vector. Duplicate rows are each used in training and encoded.
    With fewer vectors than ``entries`` the codebooks are smaller, and empty input gives no codes.
    Other columns are ignored, and a ``keep`` column named ``code`` or ``error`` is overwritten.
    """
    if min(parts, entries, scale) < 1 or entries > _MAX_CENTROIDS or rounds < 0:
        raise ValueError(
            f"cannot fit {parts} codebooks of {entries} entries in {rounds} rounds"
        )
    row_struct = struct(
        *(col(f"`{name}`") for name in dict.fromkeys(["vec_id", *keep]))
    ).alias("row")
    rows = vectors.select(row_struct, "embedding")
    rows = rows.filter(is_finite("embedding") & (array_size("embedding") % parts == 0))

    if dimension := infer_dimension(rows):
        rows = rows.filter(array_size("embedding") == dimension)
        seeds = (
            rows.orderBy(asc_nulls_last("row.vec_id"), "embedding")
            .limit(entries)
            .toArrow()
        )
        initial_centroids = _to_fixed_point(seeds["embedding"], scale).reshape(
            len(seeds), parts, -1
        )
        state, codebooks = _train_codebooks(
            spread(rows), Codebooks(initial_centroids.swapaxes(0, 1), scale), rounds
        )
    else:
        codebooks = Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
        state = _assign_codes(rows.limit(0), codebooks, np.zeros((parts, 0), bool))

    error = aggregate("distances", lit(0).cast("long"), lambda acc, x: acc + x)
    passthrough_names = (
        name
        for name in state.select("row.*").columns
        if name.lower() not in ("code", "error")
    )
    columns = (state["row"][name].alias(name) for name in passthrough_names)
    return QuantizedVectors(
        state.select(*columns, "code", error.alias("error")), codebooks
    )
