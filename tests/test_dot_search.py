"""Test that dot-product search prunes cells that cannot contain a match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelrank.functions.matrices import to_vectors
from reelrank.search import kernel
from reelrank.search.metrics import DOT


def test_low_norm_and_zero_vectors_are_pruned(monkeypatch):
    rng = np.random.default_rng(0)
    cell_ids = np.arange(10_000) // 500
    item_vectors = (
        rng.normal(size=(10_000, 8))
        * np.select([cell_ids == 0, cell_ids < 10], [1, 0.01])[:, None]
    )
    query_vectors = rng.normal(size=(50, 8))
    probed_cells = np.tile(np.arange(20), (50, 1))
    probes = {
        "probe": np.arange(50),
        "k": np.full(50, 3),
        "cells": to_vectors(probed_cells),
    }
    items = {
        "item": np.arange(10_000),
        "cell": cell_ids,
        "embedding": to_vectors(item_vectors),
    }
    comparison_counts = []
    original_pass_slab = kernel._CandidateFilter.pass_slab

    def spy_pass_slab(self, rows, estimates, copy_group):
        comparison_counts.append(estimates.size)
        return original_pass_slab(self, rows, estimates, copy_group)

    monkeypatch.setattr(kernel._CandidateFilter, "pass_slab", spy_pass_slab)
    probes["embedding"] = to_vectors(query_vectors)
    matches = kernel.best_matches(pa.table(probes), pa.table(items), DOT)
    assert (
        matches["item"].to_pylist()
        == np.argsort(-query_vectors @ item_vectors.T)[:, :3].ravel().tolist()
    )
    assert sum(comparison_counts) == 50 * 500
