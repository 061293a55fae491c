"""Tests that token files round-trip the exact token IDs the tokenizer yields for each full text."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import encoding, jobs
from reelrank.llm.encoding import BatchEncoder, is_plain_byte_level_bpe
from reelrank.llm.grammar import Grammar
from reelrank.llm.token_files import (
    read_token_range,
    read_shards,
    read_tokens,
    write_tokens,
)
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support.runs import session_with

FRAGMENTS = [
    *" \n\t,.'<7é  　\x1c\x85😀",
    "  ",
    "a",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return BatchEncoder(Path(path).read_text(), by_words=True)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(ids_of, texts)
    )


def test_cache_collisions_and_evictions_preserve_token_ids(path, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", 4)
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 5_000)
    small_cache_encoder = BatchEncoder(Path(path).read_text(), by_words=True)
    for text in [generate_text(n % 3, 50) for n in range(12)] + [None, ""]:
        assert small_cache_encoder.encode(
            pa.array([text], pa.string())
        ).data.tolist() == ids_of(text)


def test_detects_plain_byte_level_bpe_tokenizers(path):
    assert is_plain_byte_level_bpe(Path(path).read_text())
    assert not is_plain_byte_level_bpe(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 7, 70_000]), min_size=1), st.integers(1, 40), st.data()
)
def test_grammar_decodes_arbitrary_ranges(phrase, repeats, data):
    ids = np.array(phrase * repeats)
    grammar = Grammar.from_columns(Grammar.compress(ids).to_columns())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_nests_rules_and_records_expanded_lengths():
    grammar = Grammar.compress(np.tile(np.arange(16), 500))
    assert len(grammar.symbols) < 20 and grammar.rule_lengths.max() >= 512


def test_grammar_supports_vocabulary_beyond_16_bits():
    ids = np.concatenate([np.arange(70_000), np.tile([69_998, 69_999, 3], 5_000)])
    grammar = Grammar.from_columns(Grammar.compress(ids).to_columns())
    assert len(grammar.rules) and (grammar.decode() == ids).all()


def test_edge_case_rows_round_trip_in_order(spark, path, ids_of, tmp_path):
    rows = make_edge_case_rows() + [
        (n * 7 % 60, generate_text(n, 40), "web") for n in range(60)
    ]
    write_tokens(
        create_corpus_df(spark, rows), str(tmp_path), path, end_id=2, shard_bytes=1_000
    )
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert to_multiset((r.doc_id, r.ids) for r in stored) == to_multiset(
        (r[0], ids_of(r[1]) + [2]) for r in rows
    )
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored] == non_null_ids + [None] * 3
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]

    stream = [token for row in stored for token in row.ids]
    for start, stop in [(123, 4_567), (len(stream), len(stream) + 5)]:
        chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]


def test_shard_spans_arrow_batches_and_batch_size_config_is_restored(
    spark, path, tmp_path
):
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    session = session_with(spark, small_batch_conf | {max_bytes_key: "9m"})
    rows = [(n, generate_text(n, 20), "web") for n in range(300)]
    write_tokens(create_corpus_df(session, rows), str(tmp_path), path, end_id=2)
    assert set(to_multiset(read_shards(session, str(tmp_path)), "part").values()) == {1}
    assert session.conf.get(max_bytes_key) == "9m"

    session.conf.unset(max_bytes_key)
    write_tokens(
        create_corpus_df(session, rows[:1]), str(tmp_path / "again"), path, end_id=2
    )
    assert session.conf.get(max_bytes_key, None) is None


def test_empty_input(spark, path, tmp_path):
    write_tokens(create_corpus_df(spark, []), str(tmp_path), path, end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_job_matches_reference(sample, sample_rows, ids_of):
    expected, start = [], 0
    for doc_id, text, _ in sorted(sample_rows):
        ids = np.array(ids_of(text) + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert to_multiset(jobs.token_stream(*sample)) == to_multiset(expected)
