"""Test suffix-array deduplication against a brute-force count of all fixed-length substrings."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import bwt, jobs
from reelrank.llm.repeats import remove_repeats
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text, _ in rows]
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], kept_bytes


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 12))
def test_interval_expansion_computes_bounded_lcp_array(symbols, max_lcp):
    text = [*symbols, 0]
    suffix_array = bwt.suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    actual = bwt.bounded_lcp_array(np.array(text)[suffix_array - 1], max_lcp)
    assert actual.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths), 0]


def test_edge_case_rows_and_boundary_conditions(spark):
    passage = generate_text(1, 80)
    split_passage = generate_text(2, 80)
    rows = make_edge_case_rows() + [
        (1, "<" + passage[:200] + ">", "web"),
        (2, "[" + passage[:200] + "]", "web"),
        (3, "(" + passage[250:449] + ")", "web"),
        (4, "{" + passage[250:449] + "}", "web"),
        (5, split_passage[:150], "web"),
        (6, split_passage[150:300], "web"),
        (7, split_passage[:300], "web"),
        (8, "q" * 201, "web"),
        (9, "z" * 200, "web"),
        (10, "é" + "uvw" * 68 + "ü", "web"),
        (12, generate_text(910, 30_000)[130_900:131_300], "web"),
        (
            11,
            "é"
            + generate_text(3, 50)
            + "ü"
            + generate_text(4, 50)
            + "ĩ"
            + generate_text(3, 50)
            + "ö",
            "web",
        ),
    ]
    actual = to_multiset(
        remove_repeats(create_corpus_df(spark, rows)), "doc_id", "repeat_spans", "kept"
    )
    assert actual == to_multiset(brute_force_repeats(rows, 200))
    assert (1, ((1, 201),), b"<>") in actual and (8, ((0, 201),), b"") in actual


def test_skew_from_shared_phrase_is_split_by_longer_anchors(tight):
    texts = (
        f"{generate_text(n // 2, 2)} all share this {generate_text(n // 3, 3)}.{n}"
        for n in range(300)
    )
    rows = [(n, text, "") for n, text in enumerate(texts)]
    result_df = remove_repeats(create_corpus_df(tight, rows), min_length=25)
    assert to_multiset(result_df, "doc_id", "repeat_spans", "kept") == to_multiset(
        brute_force_repeats(rows, 25)
    )


def test_empty_input(spark):
    assert remove_repeats(create_corpus_df(spark, [])).collect() == []


def test_job_matches_brute_force(sample, sample_rows):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeats(sample_rows, 200):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_removed + len(kept_bytes), n_removed, len(spans), digest)
        )
    assert to_multiset(jobs.repeated_strings(*sample)) == to_multiset(expected)
