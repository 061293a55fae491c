"""Tests for trie-based token counts against a reference Viterbi pass over each full text."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.token_counts import UnigramModel, count_tokens, read_pieces
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    get_tokenizer_path,
)


def make_token_counter(pieces):
    scores = {
        bytes([byte]): min(pieces.values(), default=0) - 10 for byte in range(256)
    }
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    costs = {piece: round(-score * 1e6) for piece, score in scores.items()}
    suffixes = {piece[start:] for piece in costs for start in range(len(piece))}

    def count(text):
        data = f" {text}".encode() if text else b""
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            candidates, start = [], end - 1
            while start >= 0 and (piece := data[start:end]) in suffixes:
                if piece in costs:
                    candidates.append(
                        (best[start][0] + costs[piece], best[start][1] + 1)
                    )
                start -= 1
            best.append(min(candidates))
        return best[-1][1]

    return count


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(get_tokenizer_path("piece_bpe_32k.model"))


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.text("ab é", min_size=1, max_size=4), st.integers(-4, -1)),
    st.lists(st.text("ab éc", max_size=25), min_size=1),
)
def test_counts_match_reference_for_vocabularies_with_tied_scores(vocabulary, texts):
    texts += map("".join, itertools.product("ab é", repeat=4))
    counts = UnigramModel.of(vocabulary).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == list(map(make_token_counter(vocabulary), texts))


def test_prefers_most_likely_segmentation_over_shortest():
    model = UnigramModel.of({" ab": -9.0, " a": -1.0, "b": -1.0, " abc": -2.0})
    counts = model.count(pa.array(["ab", "abc", "ab abc é"]))
    assert counts.field("n_tokens").to_pylist() == [2, 1, 6]


def test_very_long_word():
    counts = UnigramModel.of({"a": -2.0, "aaa": -3.0}).count(pa.array(["a" * 300_001]))
    assert counts.to_pylist() == [{"n_pretokens": 2, "n_tokens": 100_002}]


def test_edge_case_rows(spark, pieces):
    result_df = count_tokens(
        create_corpus_df(spark, make_edge_case_rows()), UnigramModel.of(pieces)
    )
    reference_count = make_token_counter(pieces)
    assert to_multiset(result_df, "doc_id", "n_tokens") == to_multiset(
        (row[0], reference_count(row[1])) for row in make_edge_case_rows()
    )


def test_empty_input(spark):
    assert (
        count_tokens(create_corpus_df(spark, []), UnigramModel.of({})).collect() == []
    )


def test_job_matches_reference(sample, sample_rows, pieces):
    reference_count = make_token_counter(pieces)
    expected = to_multiset(
        (doc_id, reference_count(text)) for doc_id, text, _ in sample_rows
    )
    assert to_multiset(jobs.token_counts(*sample), "doc_id", "n_tokens") == expected
