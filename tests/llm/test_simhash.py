"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from reelrank.llm import jobs
from reelrank.llm.pigeonhole import (
    _CellIndex,
    allocate_radii,
    group_bits,
    build_hamming_edges,
)
from reelrank.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reelrank.sources.scratch import materialize
from reelrank.sources.small_tables import create_small_table
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_pairs(codes, max_distance):
    pairs = itertools.combinations(set(codes), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_simhash_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in rows]
    codes = [code for _, code in fingerprints]
    components = find_connected_components(codes, find_near_pairs(codes, 4))
    for doc_id, code in fingerprints:
        ids = [
            other_id
            for other_id, other_code in fingerprints
            if other_code in components[code] and other_id is not None
        ]
        yield doc_id, code, min(ids, default=None)


def make_near_duplicates():
    return [
        (n, generate_text(n % 3, 600) + " " + generate_text(100 + n, n // 3), "web")
        for n in range(30)
    ]


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_hamming_edges_preserve_components_for_dense_and_chained_codes(tight, distance):
    rng = np.random.default_rng(distance)

    def flip_random_bits(code, num_bits):
        return code ^ sum(
            1 << int(bit) for bit in rng.choice(64, num_bits, replace=False)
        )

    codes = [int(code) for code in rng.integers(0, 2**64, 300, np.uint64)]
    codes += [flip_random_bits(code, rng.integers(1, 10)) for code in codes]
    codes += [flip_random_bits(codes[0], rng.integers(2, 6)) for _ in range(400)]
    codes += itertools.accumulate([4] * 60, flip_random_bits, initial=codes[1])
    codes = sorted({code - 2**63 for code in codes})
    codes_df = materialize(
        create_small_table(tight, [(code,) for code in codes], "code BIGINT")
    )
    actual = find_connected_components(
        codes, build_hamming_edges(codes_df, distance).collect()
    )
    assert actual == find_connected_components(codes, find_near_pairs(codes, distance))


@pytest.mark.parametrize("loose_bits", [12, 20, 28])
def test_skipping_same_component_pairs_preserves_connectivity_in_dense_buckets(
    loose_bits,
):
    codes = np.unique(np.random.default_rng(loose_bits).integers(0, 2**loose_bits, 900))
    indices = np.arange(len(codes))
    bucket_keys = codes % 3
    cell = _CellIndex(codes, bucket_keys, indexed=indices[::2])
    cell.link(indices[1::2], bucket_keys[1::2], distance=4)

    pairs = itertools.product(codes[1::2].tolist(), codes[::2].tolist())
    near_pairs = [
        (a, b) for a, b in pairs if a % 3 == b % 3 and (a ^ b).bit_count() <= 4
    ]
    assert find_connected_components(
        codes, zip(codes, codes[cell.labels])
    ) == find_connected_components(codes, near_pairs)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_code():
    comparison_counts = []

    class CountingCell(_CellIndex):
        def _verify(self, left, right, distance):
            comparison_counts.append(len(left))
            super()._verify(left, right, distance)

    codes = np.unique(np.random.default_rng(0).integers(0, 2**20, 20_000))
    indices = np.arange(len(codes))
    cell = CountingCell(codes, 0 * codes, indices)
    cell.link(indices, 0 * codes, distance=4)
    assert not cell.labels.any() and sum(comparison_counts) < 20 * len(codes)


def test_allocate_radii_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    radii = allocate_radii(costs)
    splits = [
        split for split in itertools.product(range(6), repeat=3) if sum(split) == 5
    ]
    for code in range(50):
        best = min(splits, key=lambda split: costs[range(3), code, split].sum())
        assert tuple(radii[:, code] + 1) == best


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2_000, 2)) < 0.5, 32) ^ (rng.random((2_000, 64)) < 0.2)
    groups = group_bits(bits.T.astype(int) @ bits, len(bits), 2)
    assert sorted(sorted(set(group % 2)) for group in groups) == [[0], [1]]


def test_edge_case_rows(tight):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = near_duplicate_groups(create_corpus_df(tight, rows)).collect()
    assert to_multiset(
        (doc_id, code % 2**64, group_id) for doc_id, code, group_id in actual
    ) == to_multiset(brute_force_simhash_groups(rows))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, code)
        for doc_id, code, group_id in brute_force_simhash_groups(rows)
        if doc_id == group_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == to_multiset(representatives)


def test_empty_input(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).collect() == []


def test_job_matches_brute_force(sample, sample_rows):
    expected = (
        (doc_id, f"{code:016x}", group_id)
        for doc_id, code, group_id in brute_force_simhash_groups(sample_rows)
    )
    assert to_multiset(jobs.near_duplicates(*sample)) == to_multiset(expected)
