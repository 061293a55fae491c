"""Test quality metrics against a pure Python reference, and filter decisions against labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from reelrank.llm import jobs
from reelrank.llm.corpus import read_table
from reelrank.llm.quality import METRIC_COLUMNS, LikelihoodRatioModel, assess_quality
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def brute_force_quality(rows):
    for doc_id, text, _ in rows:
        text_bytes = (text or "").encode()
        words, lines = text_bytes.split(), [
            line for line in text_bytes.split(b"\n") if line.split()
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
        yield (
            doc_id,
            len(words),
            sum(len(word.decode()) for word in words),
            sum(byte in b"#*$%&|<>" for byte in text_bytes),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
        )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1, "a b\n\n \na b\n \na b\r\na b", ""),
        (2, "a a a a", ""),
        (3, "x y z # x y", ""),
        (4, "z <x y z>", ""),
    ]
    docs = create_corpus_df(spark, rows)
    result_df = assess_quality(
        docs, LikelihoodRatioModel.fit(docs, col("source") == "books")
    )
    assert to_multiset(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed"
    ) == to_multiset(brute_force_quality(rows))
    assert to_multiset(result_df.filter("n_words = 0"), "score", "kept") == to_multiset(
        [(0.0, False)] * 4
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    docs = create_corpus_df(
        spark, [(1, "good " * 100_000, "trusted"), (2, "bad " * 300_000, "raw")]
    )
    model = LikelihoodRatioModel.fit(docs, col("source") == "trusted", buckets=101)
    short_score, long_score, bad_score = model.scores(
        pa.array(["good", "good " * 500, "bad bad"])
    )
    assert short_score == pytest.approx(
        1.386, abs=0.01
    ) and long_score == pytest.approx(short_score, abs=0.001)
    assert bad_score < -5


def test_scores_and_decisions_match_unhashed_ngram_counts(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    good_text = f"{generate_text(1, 9)}, so. "
    bad_text = f"{generate_text(2, 7)} !!! so "
    buckets = 2**17
    rows = [(1, good_text * 30_000, "trusted"), (2, bad_text * 90_000, "")]
    rows += [(10 + n, good_text * n + bad_text * (10 - n), "") for n in range(11)]
    target_counts = Counter(extract_ngrams(rows[0][1]))
    raw_counts = Counter(ngram for row in rows for ngram in extract_ngrams(row[1]))
    raw_probs = {
        ngram: (count + 1) / (raw_counts.total() + buckets)
        for ngram, count in raw_counts.items()
    }
    prior = 4 * buckets
    smoothed_total = target_counts.total() + prior
    log_ratios = {
        ngram: math.log((target_counts[ngram] / prob + prior) / smoothed_total)
        for ngram, prob in raw_probs.items()
    }
    expected_scores = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for _, text, _ in rows
    ]

    docs = create_corpus_df(spark, rows)
    model = LikelihoodRatioModel.fit(docs, col("source") == "trusted", buckets)
    results = (
        assess_quality(docs, model, max_repeat_percent=100).orderBy("doc_id").collect()
    )
    assert [row.score for row in results] == pytest.approx(expected_scores)
    assert [row.kept for row in results] == [
        score >= -0.25 for score in expected_scores
    ]
    assert {row.kept for row in results[2:]} == {False, True}


def test_only_base_rules_reject_without_trusted_text(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    model = LikelihoodRatioModel.fit(docs, lit(None).cast("boolean"))
    result_df = assess_quality(docs, model, min_score=0)
    assert all(
        row.score == 0 and row.kept != row.base_failed for row in result_df.collect()
    )


def test_empty_input(spark):
    docs = create_corpus_df(spark, [])
    assert (
        assess_quality(docs, LikelihoodRatioModel.fit(docs, lit(True))).collect() == []
    )


def test_decisions_match_held_out_labels(sample):
    docs = read_table(*sample, "documents").join(
        read_table(*sample, "labels"), "doc_id", "left"
    )
    model = LikelihoodRatioModel.fit(docs, (col("quality") == 1) & ~jobs.is_held_out())
    held_out_df = assess_quality(docs, model).filter(
        jobs.is_held_out() & ~col("base_failed")
    )
    assert set(
        to_multiset(held_out_df.dropna(subset="quality"), "quality", "kept")
    ) == {(0, False), (1, True)}


def test_job_matches_brute_force(sample, sample_rows):
    result_df = jobs.quality_verdicts(*sample)
    assert to_multiset(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed"
    ) == to_multiset(brute_force_quality(sample_rows))
    assert set(to_multiset(result_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }
