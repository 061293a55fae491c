"""Test the built-in encoder's memory usage on long texts and its token hash cache."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.functions.matrices import to_matrix, normalize_rows
from reelrank.operators.encoders import make_token_hasher


def compute_hash_signs(token: str, dimension: int) -> list[int]:
    digests = (
        hashlib.md5(f"{token}:{n}".encode()).hexdigest() for n in range(dimension)
    )
    return [1 if digest[0] < "8" else -1 for digest in digests]


def test_peak_memory_does_not_scale_with_batch_token_count():
    texts = pa.array([[f"w{text}_{n}" for n in range(500)] for text in range(80)])
    encode = make_token_hasher(64)
    encode(texts)
    tracemalloc.start()
    try:
        vectors, (_, peak_bytes) = encode(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(vectors) == 80 and peak_bytes < 12 * 2**20


def test_chunked_summation_matches_full_text_vectors():
    texts = pa.array([["c"], ["a", "b", "a"] * 500, [], None, ["b"] * 700 + ["c"]])[1:]
    a, b, c = (np.array(compute_hash_signs(token, 1536), float) for token in "abc")
    vectors = make_token_hasher(1536)(texts)
    expected = normalize_rows(np.array([1000 * a + 500 * b, 700 * b + c])).astype(
        np.float32
    )
    assert vectors.is_null().to_pylist() == [False, True, True, False]
    assert np.array_equal(to_matrix(vectors.drop_null()), expected)


def test_token_hashes_are_cached_across_tasks(monkeypatch):
    md5_calls = []
    md5 = hashlib.md5
    texts = pa.array([["cats", "dogs"]])
    expected = make_token_hasher(1536)(texts)
    monkeypatch.setattr(
        hashlib,
        "md5",
        lambda text, **kwargs: md5_calls.append(text) or md5(text, **kwargs),
    )
    assert make_token_hasher(1536)(texts) == expected and not md5_calls
