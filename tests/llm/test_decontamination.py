"""Test benchmark decontamination against a brute-force, word-by-word comparison of all n-grams."""

from __future__ import annotations

import re

from pyspark.sql.functions import length, transform

from reelrank.llm import decontamination, jobs, jobs_sql
from reelrank.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import run_sql
from tests.support.runs import LOW_LIMITS, session_with

LONG_ITEM_WORDS = generate_text(1, 25).split()
BENCHMARK_ITEMS = [
    (9, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:15])),
    (11, "Short, short ÉTÉ!"),
    (12, "?!"),
    (13, None),
    (None, "nameless item"),
]
ROWS = make_edge_case_rows() + [
    (1, "Before: " + ", ".join(LONG_ITEM_WORDS[3:17]).upper() + ". After", "web"),
    (2, " ".join(LONG_ITEM_WORDS[:9]) + " x " + " ".join(LONG_ITEM_WORDS[9:18]), "web"),
    (3, "short short short ÉtÉ", "web"),
    (4, "short short été", "web"),
    (5, "a nameless_item", "web"),
    (5, "a nameless_item", "web"),
    (6, " ".join(LONG_ITEM_WORDS[:10] + ["gap"] + LONG_ITEM_WORDS[15:]), "web"),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngrams = [
        (item_id, item_words[start : start + 10])
        for item_id, item_words in ((item_id, words(text)) for item_id, text in items)
        for start in range(max(len(item_words) - 9, 1))
        if item_words
    ]
    for doc_id, text, _ in rows:
        doc_words, hit_positions, matched_item_ids = words(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                i
                for i in range(len(doc_words))
                if doc_words[i : i + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_corpus_df(spark, items, "item_id BIGINT, text STRING")


def run_contamination_report(spark, rows, items=BENCHMARK_ITEMS):
    report_df = find_contamination(
        create_corpus_df(spark, rows), benchmark(spark, items)
    )
    return to_multiset(report_df, "doc_id", "n_words", "n_hit", "items")


def test_edge_case_rows_match_brute_force(spark):
    actual = run_contamination_report(spark, ROWS)
    assert actual == to_multiset(brute_force_contamination(ROWS, BENCHMARK_ITEMS))
    assert (1, 16, 14, ("10", "9")) in actual


def test_benchmark_too_large_to_broadcast_uses_bloom_filtered_join(tight):
    rows = ROWS + [(1_000 + n, f"{n} nameless item", "web") for n in range(40)]
    assert run_contamination_report(tight, rows) == to_multiset(
        brute_force_contamination(rows, BENCHMARK_ITEMS)
    )


def test_benchmark_too_large_for_one_bloom_filter_is_processed_in_blocks(spark):
    session = session_with(spark, LOW_LIMITS | {decontamination.BLOCK_BYTES.key: 20})
    assert run_contamination_report(session, ROWS) == to_multiset(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_bloom_filter_candidates_are_verified(tight, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words_col: transform(words_col, length)
    )
    assert run_contamination_report(tight, ROWS) == to_multiset(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words_col: transform(words_col, length)
    )
    assert run_contamination_report(spark, ROWS) == to_multiset(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = create_corpus_df(spark, ROWS)
    clean_rows = [row for row in ROWS if row[0] not in (1, 3, 5, 6)]
    assert to_multiset(
        drop_contaminated(docs, benchmark(spark)), "doc_id", "text", "source"
    ) == to_multiset(clean_rows)
    trimmed_rows = [
        (1, "Before: After"),
        (3, "short "),
        (5, "a "),
        (5, "a "),
        (6, "gap "),
    ]
    expected = to_multiset(trimmed_rows + [row[:2] for row in clean_rows])
    assert (
        to_multiset(remove_contaminated_spans(docs, benchmark(spark)), "doc_id", "text")
        == expected
    )


def test_empty_corpus_or_benchmark(spark):
    assert not run_contamination_report(spark, [])
    assert run_contamination_report(spark, [(1, "two words", "")], []) == to_multiset(
        [(1, 2, 0, [])]
    )


def test_job_matches_reference_sql(sample):
    expected = run_sql(sample.folder, jobs_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert to_multiset(jobs.benchmark_overlap(*sample)) == to_multiset(
        expected.to_pylist()
    )
