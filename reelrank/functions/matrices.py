"""Small NumPy and Arrow helpers for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows of a float64 matrix. They must be non-null and of equal length."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert each row of ``matrix`` to an Arrow list; rows flagged in ``missing`` become null."""
    num_rows, dimension = matrix.shape
    is_valid = np.ones(num_rows, dtype=bool) if missing is None else ~missing
    offsets = np.concatenate([[0], np.cumsum(is_valid) * dimension]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix[is_valid].ravel(), mask=pa.array(~is_valid)
    )


def row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, so the result is bit-identical to Spark's ``aggregate``."""
    return np.cumsum(matrix, axis=1)[:, -1].copy()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; all-zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def positions_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position in its run of consecutive entries with equal keys."""
    index = np.arange(len(keys[0]))
    is_run_start = np.any([np.diff(key, prepend=key[:1]) for key in keys], axis=0)
    return index - np.maximum.accumulate(index * is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def grouped_sums(
    group_ids: np.ndarray, group_count: int, matrix: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Sum the rows ``matrix[row_indices]``, grouped by the corresponding ``group_ids``."""
    columns = np.ascontiguousarray(matrix.T)
    return np.column_stack(
        [np.bincount(group_ids, column[row_indices], group_count) for column in columns]
    )
