"""Test that blockwise search keeps compact top-k state between blocks and updates it exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.matrices import to_vectors
from reelrank.search.kernel import best_matches, sweep_best
from reelrank.search.metrics import COSINE, DOT, L2, Metric

# 8 bytes each for the video id, cost, squared L2 distance and cosine similarity.
BYTES_PER_MATCH = 32


def make_probes(vectors: np.ndarray, k: np.ndarray) -> pa.Table:
    ids = pa.StructArray.from_arrays(
        [np.arange(len(k)), -np.arange(len(k))], ["high", "low"]
    )
    return pa.table(
        {"probe": ids, "embedding": to_vectors(vectors.astype(np.float32)), "k": k}
    )


def make_items(vectors: np.ndarray) -> pa.Table:
    ids = np.random.default_rng(1).permutation(len(vectors))
    return pa.table({"item": ids, "embedding": to_vectors(vectors.astype(np.float32))})


def split_into_blocks(items: pa.Table, block_size: int) -> list[pa.Table]:
    return [
        items.slice(start, block_size) for start in range(0, len(items), block_size)
    ]


def sort_matches(matches: pa.Table) -> pa.Table:
    return matches.flatten().sort_by(
        [("probe.high", "ascending"), ("item", "ascending")]
    )


@pytest.mark.parametrize("k", [5, 10, 20])
def test_buffered_matches_do_not_duplicate_request_data(k):
    rng = np.random.default_rng(0)
    probes = make_probes(rng.normal(size=(4000, 4)), np.full(4000, k))
    items = make_items(rng.normal(size=(400, 4)))
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def iter_blocks():
        for block in split_into_blocks(items, 100):
            yield block
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    assert sum(map(len, sweep_best(probes, iter_blocks(), L2))) == len(probes) * k
    assert max(allocated_bytes) < 1.2 * len(probes) * k * BYTES_PER_MATCH


def test_videos_that_cannot_reach_top_k_are_not_scored(monkeypatch):
    rng = np.random.default_rng(0)
    probes = make_probes(rng.normal(size=(50, 4)), np.full(50, 5))
    items = make_items(
        rng.normal(size=(1000, 4)) + 100 * (np.arange(1000) >= 100)[:, None]
    )
    pair_counts, original_measure = [], Metric.measure

    def spy_measure(self, probes, items):
        pair_counts.append(len(probes))
        return original_measure(self, probes, items)

    monkeypatch.setattr(Metric, "measure", spy_measure)
    assert (
        sum(map(len, sweep_best(probes, split_into_blocks(items, 100), L2))) == 50 * 5
    )
    assert sum(pair_counts) < 2 * 50 * 5


@pytest.mark.parametrize(
    "metric", [L2, COSINE, DOT, Metric("l2", 1), Metric("cosine", 1)]
)
@pytest.mark.parametrize(
    ("scale", "offset", "noise"),
    [(1, 0, 0), (1, 0, 1), (1, 0, 1e-6), (1, 1e4, 1e-2), (1e20, 0, 1), (1e-25, 0, 1)],
    ids=["ties", "scattered", "near ties", "far out", "huge", "tiny"],
)
def test_blockwise_search_matches_full_search(metric, scale, offset, noise):
    rng = np.random.default_rng(0)
    vectors = (
        scale * (rng.integers(-1, 2, (660, 3)) + noise * rng.normal(size=(660, 3)))
        + offset
    )
    vectors[::17] = 0
    probes = make_probes(vectors[:60], rng.choice([1, 3, 40, 150, 10**9], 60))
    items = make_items(vectors[60:])
    actual = pa.concat_tables(sweep_best(probes, split_into_blocks(items, 70), metric))
    assert sort_matches(actual).equals(
        sort_matches(best_matches(probes, items, metric))
    )


def test_blockwise_search_respects_as_of_exclusions_and_per_probe_metrics():
    rng = np.random.default_rng(0)
    probes = make_probes(rng.integers(-2, 3, (60, 3)), rng.integers(1, 30, 60))
    items = make_items(rng.integers(-2, 3, (300, 3))).append_column(
        "since", [np.arange(300) // 3]
    )
    for name, values in {
        "as_of": np.arange(60) * 2,
        "hidden": rng.integers(0, 300, (60, 20)).tolist(),
        "measure": ["l2", "cosine"] * 30,
    }.items():
        probes = probes.append_column(name, [values])
    actual = pa.concat_tables(
        sweep_best(probes, split_into_blocks(items, 40)[::-1], L2)
    )
    assert sort_matches(actual).equals(sort_matches(best_matches(probes, items, L2)))
