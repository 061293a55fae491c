"""Test source mixing targets against iterative reallocation, and the guarantees of pivotal rounding."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from reelrank.llm import jobs
from reelrank.llm.mixing import mix_corpus, named_weights, plan_mix
from tests.llm.corpora import to_multiset, create_corpus_df, make_edge_case_rows


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    sizes, targets = brute_force_targets(rows)
    assert to_multiset((row.doc_id, row.source) for row in plan) == to_multiset(
        (row[0], row[2]) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = target / sizes[source] if sizes[source] else 0
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max_size / 2 + 1e-6
        )


def test_edge_case_rows_meet_targets_with_small_fan_in(tight):
    rows = make_edge_case_rows() + [
        (n, "w " * (n % 97), ("hot", "hot", "cold")[n % 3]) for n in range(600)
    ]
    rows += [(700, None, "silent")]
    assert_meets_targets(
        plan_mix(create_corpus_df(tight, rows), **jobs.MIX_OPTIONS, fan_in=8).collect(),
        rows,
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 9, 60)[n % 3], "web") for n in range(9_000)]
    plan_df = plan_mix(
        create_corpus_df(spark, rows), named_weights({"web": 1}), total_share=1.3
    )
    for _, avg_copies in plan_df.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.02)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [
        (n, "w " * (n + 1), ("web", "spam", None)[n % 3]) for n in range(90)
    ]
    docs = create_corpus_df(spark, rows)
    weights = named_weights({"web": 9, "spam": 0, None: 0.5}, others=1)
    plan = plan_mix(docs, weights).collect()
    mixed_df = mix_corpus(docs.repartition(5), weights)
    assert mixed_df.columns == docs.columns
    expected = to_multiset(
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    )
    assert to_multiset(mixed_df, "doc_id", "source", "copies") == expected
    assert {row.copies for row in plan if row.source == "spam"} == {0}


def test_duplicate_rows_meet_target_within_one_row(tight):
    rows = [(1, "w " * 10, "web")] * 1_001
    docs = create_corpus_df(tight, rows)
    plan = plan_mix(docs, **jobs.MIX_OPTIONS).collect()
    assert_meets_targets(plan, rows)
    assert (
        mix_corpus(docs, **jobs.MIX_OPTIONS).count()
        == sum(row.copies for row in plan)
        in (1_501, 1_502)
    )


def test_empty_input(spark):
    assert plan_mix(create_corpus_df(spark, []), **jobs.MIX_OPTIONS).collect() == []


def test_job_meets_targets(sample, sample_rows):
    plan = jobs.source_mix(*sample).collect()
    assert_meets_targets(plan, sample_rows)
    assert all(row.taken == row.size * row.copies for row in plan)
