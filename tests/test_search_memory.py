"""Tests that a search task's peak memory stays close to the size of its input vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.matrices import to_vectors
from reelrank.search.kernel import best_matches
from reelrank.search.metrics import COSINE, L2


@pytest.mark.parametrize(
    ("metric", "k", "probe_columns", "item_columns"),
    [
        pytest.param(L2, 15, {}, {}, id="short lists"),
        pytest.param(L2, 3600, {}, {}, id="long lists"),
        pytest.param(COSINE, 5, {}, {}, id="cosine"),
        pytest.param(L2, 10, {"as_of": 1}, {"since": 0}, id="as of arrival"),
        pytest.param(L2, 10, {"cells": [0]}, {"cell": 0}, id="in cells"),
    ],
)
def test_peak_memory_is_bounded_by_input_size(metric, k, probe_columns, item_columns):
    def make_table(
        id_column: str, vectors: np.ndarray, extra_columns: dict
    ) -> pa.Table:
        constants = {
            column: [value] * len(vectors) for column, value in extra_columns.items()
        }
        return pa.table(
            {
                id_column: range(len(vectors)),
                "embedding": to_vectors(vectors),
                **constants,
            }
        )

    embeddings = np.random.default_rng(0).normal(size=(2**17, 64)).astype(np.float32)
    probes = make_table("probe", embeddings[:20], {"k": k, **probe_columns})
    items = make_table("item", embeddings, item_columns)
    tracemalloc.start()
    try:
        matches, (_, peak_bytes) = (
            best_matches(probes, items, metric),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert len(matches) == 20 * k and peak_bytes < 4 * embeddings.nbytes
