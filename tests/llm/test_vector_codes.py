"""Tests for incremental product quantization against Lloyd's algorithm with full scans."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.llm import jobs, vector_codes
from reelrank.llm.vector_codes import compress_vectors, update_assignments
from tests.llm.corpora import to_multiset, create_corpus_df
from tests.support.runs import session_with

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def find_nearest_codeword(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, codeword)) for codeword in codebook
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_vector_codes(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector) -> bool:
        return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)

    rows = [row for row in rows if is_valid(row[1])]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(rows[0][1]) // 8
    codebook_values = []
    assignments = []
    for offset in range(0, 8 * width, width):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][offset : offset + width]]
            for row in rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_codeword(subvector, codebook)[0]].append(
                    subvector
                )
            means = (
                [sum(column) // len(cluster) for column in zip(*cluster)]
                for cluster in clusters
            )
            codebook = [mean or codeword for mean, codeword in zip(means, codebook)]
        codebook_values += [value for codeword in codebook for value in codeword]
        assignments.append(
            [find_nearest_codeword(subvector, codebook) for subvector in subvectors]
        )

    codes = [
        bytes(index for index, _ in row_assignments).hex()
        for row_assignments in zip(*assignments)
    ]
    errors = [
        sum(error for _, error in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    label_errors = Counter()
    for row, error in zip(rows, errors):
        label_errors[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (r[0], code, e, label_errors[r[2]], digest)
        for r, code, e in zip(rows, codes, errors)
    ]


def run_job(session, data_dir: Path, rows: list[tuple]) -> Counter:
    create_corpus_df(session, rows, VECTORS_SCHEMA).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return to_multiset(jobs.vector_codes(session, str(data_dir)))


def make_coarse_vectors(count: int, dimension: int = 16) -> list[list[float]]:
    """Generate vectors on a grid coarse enough that most distances tie."""
    return (
        np.random.default_rng(count).integers(-7, 7, (count, dimension)) / 8192
    ).tolist()


def test_stable_subvectors_scan_only_moved_codewords_and_ties_pick_lowest_index(
    monkeypatch,
):
    scan_sizes = []
    original_nearest = vector_codes._nearest

    def nearest_spy(subvectors, codewords):
        scan_sizes.append((len(subvectors), len(codewords)))
        return original_nearest(subvectors, codewords)

    monkeypatch.setattr(vector_codes, "_nearest", nearest_spy)
    subvectors = np.array([[9], [11], [30], [50]])
    codewords = np.array([[8], [10], [12], [50]])
    codes = np.array([1, 1, 2, 3], np.uint8)
    min_distances = np.array([1, 1, 0, 0])
    update_assignments(
        subvectors,
        codewords,
        np.array([True, False, True, False]),
        codes,
        min_distances,
    )
    assert (codes.tolist(), min_distances.tolist()) == ([0, 1, 2, 3], [1, 1, 324, 0])
    assert scan_sizes == [(1, 4), (3, 2)]


def test_handles_ties_nulls_duplicates_and_skewed_labels(tight, tmp_path):
    vectors = make_coarse_vectors(300)
    rows = [
        (n * 7 % 300 - 5, v, None if n % 2 else n % 7) for n, v in enumerate(vectors)
    ]
    rows += [
        (None, vectors[1], 3),
        (-5, vectors[2], 3),
        rows[0],
        *[(400, vectors[3], 1)] * 150,
    ]
    rows += [
        (-9, invalid, 1)
        for invalid in (None, [], [None] * 16, [math.nan] * 16, [-math.inf] * 16)
    ]
    assert run_job(tight, tmp_path, rows) == to_multiset(brute_force_vector_codes(rows))


@pytest.mark.parametrize("count", [1, 5])
def test_codebook_shrinks_with_fewer_vectors_than_codewords(spark, tmp_path, count):
    rows = [(n, vector, 0) for n, vector in enumerate(make_coarse_vectors(count, 4096))]
    assert run_job(spark, tmp_path, rows) == to_multiset(brute_force_vector_codes(rows))


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, [1.0] * 7, 0)]])
def test_returns_no_codes_without_valid_vectors(spark, tmp_path, rows):
    assert not run_job(spark, tmp_path, rows)


def test_reconstruction_error_matches_and_only_last_iteration_stays_on_disk(spark):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [(n, vector, 0) for n, vector in enumerate(make_coarse_vectors(90, 6))]
    vectors_df = create_corpus_df(session, [*rows, (-1, [0.0] * 9, 0)], VECTORS_SCHEMA)
    passthrough_cols = ["embedding", "code", "point", "a.b"]
    codes_df, codebooks = compress_vectors(
        vectors_df, parts=3, entries=4, scale=8192, keep=passthrough_cols
    )
    assert codes_df.columns == ["vec_id", "embedding", "point", "a.b", "code", "error"]
    decoded = codes_df.select(
        "embedding", codebooks.decode("code"), "error", "point"
    ).collect()
    assert len(decoded) == len(rows)
    for vector, approximation, error, extra in decoded:
        assert np.square(8192 * np.subtract(vector, approximation)).sum() == error
        assert extra == "extra"
    assert (
        len(list(Path(urlparse(codes_df.inputFiles()[0]).path).parents[1].iterdir()))
        == 1
    )


def test_rejects_components_that_overflow_64_bit_distances(spark):
    with pytest.raises(ValueError, match="64 bits"):
        compress_vectors(create_corpus_df(spark, [(1, [1e30] * 8, 0)], VECTORS_SCHEMA))


def test_job_matches_brute_force(sample):
    records = pq.read_table(f"{sample.folder}/embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"], row["label"]) for row in records]
    assert to_multiset(jobs.vector_codes(*sample)) == to_multiset(
        brute_force_vector_codes(rows)
    )
