"""Test that broadcast, Bloom-filtered and shuffle joins attach the same annotations to documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, xxhash64

from reelrank.llm import corpus
from reelrank.llm.bloom import BloomFilter
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.runs import session_with

ROWS = make_edge_case_rows() + [
    (n, generate_text(n, 5), "web" if n % 3 else "books") for n in range(300)
]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(16_384), xxhash64("id"), max_bytes=32_768)
    passed_df = bloom_filter.mark(
        spark.range(116_384), xxhash64("id"), "passes"
    ).filter("passes")
    true_positives, false_positives = passed_df.agg(
        count_if(col("id") < 16_384), count("*") - 16_384
    ).first()
    assert bloom_filter.table.agg(F.sum(size("words"))).first()[0] * 8 == 32_768
    assert true_positives == 16_384 and 0 < false_positives < 700


@pytest.mark.parametrize(
    ("limit", "is_filtered"), [(2**20, False), (1_000, True), (0, False)]
)
def test_all_join_strategies_return_same_rows(spark, limit, is_filtered):
    conf = {
        corpus.BROADCAST_BYTES.key: limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    docs = create_corpus_df(session_with(spark, conf), ROWS)
    non_web_df = docs.filter("source IS DISTINCT FROM 'web'")
    annotations_df = non_web_df.select(
        corpus.row_key(), lit(7).alias("score")
    ).distinct()

    joined_df = corpus.join_annotations(docs, annotations_df)
    assert joined_df.columns == docs.columns
    assert (
        "Union" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    ) == is_filtered
    expected = [
        (doc_id, text, None if source == "web" else 7) for doc_id, text, source in ROWS
    ]
    assert to_multiset(joined_df, "doc_id", "text", "score") == to_multiset(expected)
    assert to_multiset(corpus.semi_join(docs, annotations_df)) == to_multiset(
        non_web_df
    )
    assert to_multiset(corpus.anti_join(docs, annotations_df)) == to_multiset(
        docs.filter("source = 'web'")
    )


def test_join_keys_of_different_integer_widths_match(spark):
    docs = create_corpus_df(
        session_with(spark, {corpus.BROADCAST_BYTES.key: 1_000}), ROWS
    )
    keys_df = docs.sparkSession.range(100).select(
        col("id").cast("int").alias(corpus.KEY)
    )
    assert to_multiset(
        corpus.semi_join(docs, keys_df, col("doc_id")), "doc_id"
    ) == to_multiset(zip(range(100)))
