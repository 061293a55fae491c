"""Test that the search kernel exactly matches scoring and sorting all pairs by brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions import vectors
from reelrank.functions.matrices import to_vectors
from reelrank.search.kernel import ITEMS_PER_CHUNK, best_matches
from reelrank.search.metrics import COSINE, DOT, L2, Metric

METRICS = [L2, COSINE, DOT, Metric("l2", 2), Metric("cosine", 2)]


def generate_vectors(
    rng: np.random.Generator, count: int, distribution: str
) -> np.ndarray:
    """Generate 8-dimensional float32 vectors from the named stress-test distribution."""
    noise = rng.normal(size=(count, 8))
    samples = {
        "plain": noise,
        "ties": rng.integers(-1, 2, size=(count, 8)) * (rng.random((count, 8)) < 0.3),
        "near copies": 1 + 1e-6 * noise,
        "far away": 1e4 + noise,
        "mixed sizes": noise * 10.0 ** rng.integers(-6, 7, size=(count, 1)),
        "extreme sizes": noise * 10.0 ** rng.integers(-42, 37, size=(count, 1)),
        "minute": 1e-25 * noise,
    }
    return samples[distribution].astype(np.float32)


DISTRIBUTIONS = st.sampled_from(
    [
        "plain",
        "ties",
        "near copies",
        "far away",
        "mixed sizes",
        "extreme sizes",
        "minute",
    ]
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    metric=st.sampled_from(METRICS),
    shapes=DISTRIBUTIONS.flatmap(
        lambda name: st.tuples(st.just(name), st.just(name) | DISTRIBUTIONS)
    ),
    count=st.sampled_from([1, 7, 300, ITEMS_PER_CHUNK + 500]),
    timed=st.booleans(),
    celled=st.booleans(),
)
def test_best_matches_agrees_with_full_sort(seed, metric, shapes, count, timed, celled):
    rng = np.random.default_rng(seed)
    query_vectors = generate_vectors(rng, 6, shapes[0])
    item_vectors = generate_vectors(rng, count, shapes[1])
    ids = rng.permutation(count) - 3
    top_ks = rng.choice([1, 2, 5, 40, 2**40], size=6)
    probes = {
        "probe": np.arange(6),
        "k": top_ks,
        "embedding": to_vectors(query_vectors),
    }
    items = {"item": ids, "embedding": to_vectors(item_vectors)}
    visible = np.ones((6, count), bool)
    if timed:
        probes["as_of"], items["since"] = rng.integers(10, size=6), rng.integers(
            10, size=count
        )
        visible &= items["since"] < probes["as_of"][:, None]
    if celled:
        probed_cells = np.array([rng.permutation(4)[:2] for _ in range(6)])
        probes["cells"], items["cell"] = to_vectors(probed_cells), rng.integers(
            4, size=count
        )
        visible &= (probed_cells[:, :, None] == items["cell"]).any(axis=1)

    matches = best_matches(pa.table(probes), pa.table(items), metric).to_pandas()
    for probe, mask in enumerate(visible):
        pairs = np.broadcast_arrays(
            query_vectors[probe].astype(float), item_vectors[mask].astype(float)
        )
        top_indices = np.lexsort((ids[mask], metric.measure(*pairs)["cost"]))[
            : top_ks[probe]
        ]
        assert (
            matches[matches["probe"] == probe]["item"].tolist()
            == ids[mask][top_indices].tolist()
        )


@pytest.mark.parametrize("shape", ["plain", "ties", "extreme sizes"])
def test_numpy_metrics_match_spark_expressions_exactly(spark, shape):
    rng = np.random.default_rng(0)
    left = generate_vectors(rng, 200, shape)
    right = generate_vectors(rng, 200, shape)
    pairs_df = spark.createDataFrame(
        pa.table({"a": to_vectors(left), "b": to_vectors(right)})
    )
    spark_result = pairs_df.select(
        vectors.l2_sq("a", "b"), vectors.cosine("a", "b")
    ).toArrow()
    numpy_result = L2.measure(left.astype(float), right.astype(float))
    np.testing.assert_array_equal(spark_result[0].to_numpy(), numpy_result["l2_sq"])
    np.testing.assert_array_equal(spark_result[1].to_numpy(), numpy_result["cosine"])
