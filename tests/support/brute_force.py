"""Exact in-memory vector computations, used as ground truth for approximate results."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.defaults import DIMENSION


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_ranked_lists(result: pa.Table, key: str) -> dict[int, list[dict]]:
    """Group rows by key in rank order, asserting that ranks are consecutive from 1."""
    ranked_lists = defaultdict(list)
    for record in result.sort_by("rank").to_pylist():
        ranked_lists[record[key]].append(record)
        assert record["rank"] == len(ranked_lists[record[key]])
    return dict(ranked_lists)


@dataclass(frozen=True)
class Vectors:
    """The valid embeddings of a table, sorted by ``ids``."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(
        cls, records: list[dict], key: str = "video_id", directed: bool = False
    ) -> Vectors:
        """Build from records with a valid embedding, excluding zero vectors if ``directed``."""
        embeddings = {
            record[key]: np.array(record["embedding"] or [], float)
            for record in records
        }
        ids = sorted(
            vector_id
            for vector_id, v in embeddings.items()
            if len(v) == DIMENSION
            and np.isfinite(v).all()
            and (v.any() or not directed)
        )
        return cls(
            np.array(ids, np.int64),
            np.reshape([embeddings[i] for i in ids], (-1, DIMENSION)),
        )

    def places(self, ids: list[int]) -> np.ndarray:
        """Return the row indices of the given IDs, which must all be present."""
        indices = np.searchsorted(self.ids, ids)
        assert self.ids[indices].tolist() == list(ids)
        return indices

    def l2_sq(self, query: np.ndarray) -> np.ndarray:
        """Return the squared L2 distance from each vector to ``query``."""
        return np.square(self.matrix - query).sum(axis=1)

    def cosines(self, query: np.ndarray) -> np.ndarray:
        """Return each vector's cosine similarity to ``query``. All vectors must be non-zero."""
        norm_products = np.linalg.norm(self.matrix, axis=1) * np.linalg.norm(query)
        return (self.matrix * query).sum(axis=1) / norm_products
