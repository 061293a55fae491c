"""Test duplicate detection, clustering and PCA against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.models.principal_axes import PrincipalAxes
from reelrank.plans import curation
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from tests.support.brute_force import Vectors, read_records
from tests.support.compare import rows
from tests.support.runs import DataSet, Outcome, parametrize_jobs, run_job
from tests.support.tables import vector, write_tables


def compute_expected_links(videos: Vectors) -> dict[tuple[int, int], float]:
    links = {}
    for video_id, embedding in zip(videos.ids.tolist(), videos.matrix):
        cosines = videos.cosines(embedding)
        for index in np.flatnonzero((cosines >= 0.98) & (videos.ids > video_id)):
            links[video_id, int(videos.ids[index])] = cosines[index]
    return links


def compute_expected_groups(videos: Vectors) -> list[tuple[int, int, int]]:
    groups = {video_id: {video_id} for video_id in videos.ids.tolist()}
    for video_id, other_id in compute_expected_links(videos):
        merged = groups[video_id] | groups[other_id]
        groups.update(dict.fromkeys(merged, merged))
    return [(video_id, min(group), len(group)) for video_id, group in groups.items()]


def write_catalog(tmp_path, embeddings) -> str:
    videos = [
        (video_id, "", "", list(embedding))
        for video_id, embedding in enumerate(embeddings)
    ]
    return write_tables(tmp_path, videos=videos)


@pytest.fixture(scope="module")
def reuploads(tmp_path_factory) -> str:
    """Write a dense near-duplicate cluster, a long chain, exact duplicates and unrelated videos."""
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + 0.09 * rng.normal(size=(120, 64))
    chain = [vector(np.cos(angle), np.sin(angle)) for angle in np.arange(40) * 0.12]
    embeddings = np.vstack(
        [cluster, chain, [cluster[0]] * 30, rng.normal(size=(100, 64))]
    )
    return write_catalog(
        tmp_path_factory.mktemp("reuploads"), rng.permutation(embeddings)
    )


def check_pairs(result, folder: str) -> None:
    expected = compute_expected_links(
        Vectors.of(read_records(folder, "videos"), directed=True)
    )
    pairs = rows(result)
    actual = {(video_id, other_id): cosine for video_id, other_id, cosine in pairs}
    assert len(actual) == len(pairs) >= 0.95 * len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, rel=1e-12)
    assert all(
        pair in actual for pair, cosine in expected.items() if cosine > 1 - 1e-12
    )


@parametrize_jobs(curation.near_duplicate_videos)
def test_near_duplicates(outcome):
    check_pairs(outcome.result, outcome.folder)


def test_near_duplicates_among_many_reuploads(any_session, reuploads):
    check_pairs(curation.near_duplicate_videos(any_session, reuploads), reuploads)


@parametrize_jobs(curation.duplicate_video_groups)
def test_duplicate_groups(outcome):
    videos = Vectors.of(read_records(outcome.folder, "videos"), directed=True)
    assert rows(outcome.result) == compute_expected_groups(videos)


def test_chains_and_dense_clusters_each_form_one_group(any_session, reuploads):
    groups = rows(curation.duplicate_video_groups(any_session, reuploads))
    assert groups == compute_expected_groups(
        Vectors.of(read_records(reuploads, "videos"))
    )
    assert {size for _, _, size in groups} == {1, 40, 150}


def check_clusters(outcome: Outcome) -> None:
    videos = Vectors.of(read_records(outcome.folder, "videos"))
    result = outcome.result.sort_by("video_id")
    assert result["video_id"].to_pylist() == videos.ids.tolist()
    labels = result["cluster"].to_numpy()
    num_distinct = len(np.unique(videos.matrix, axis=0))
    assert set(labels) == set(range(min(32, num_distinct)))
    assert (
        len(np.unique(np.column_stack([videos.matrix, labels]), axis=0)) == num_distinct
    )
    if num_distinct:
        centroids = np.array(
            [videos.matrix[labels == c].mean(axis=0) for c in np.unique(labels)]
        )
        stored_centroids = [
            centroid for _, centroid in rows(outcome.store.read("cluster_centres"))
        ]
        assert np.array(stored_centroids) == pytest.approx(centroids)
        distances = np.column_stack([videos.l2_sq(centroid) for centroid in centroids])
        assigned_distances = distances[np.arange(len(labels)), labels]
        assert result["l2_sq"].to_numpy() == pytest.approx(assigned_distances)
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98


@parametrize_jobs(curation.cluster_videos)
def test_clusters_are_non_empty_and_converged(outcome):
    check_clusters(outcome)


@pytest.mark.parametrize("distinct", [1, 32, 34])
def test_clustering_handles_few_nearly_identical_vectors(spark, tmp_path, distinct):
    embeddings = [vector(1, step * 1e-9) for step in range(distinct)]
    dataset = DataSet(spark, write_catalog(tmp_path / "in", embeddings * 3))
    check_clusters(run_job(curation.cluster_videos, dataset, str(tmp_path / "out")))


@parametrize_jobs(curation.reduce_vector_dimensions)
def test_principal_components(outcome):
    videos = Vectors.of(read_records(outcome.folder, "videos"))
    result = outcome.result.sort_by("video_id")
    assert result["video_id"].to_pylist() == videos.ids.tolist()
    if len(result):
        centred = videos.matrix - videos.matrix.mean(axis=0)
        expected = centred @ np.linalg.svd(centred).Vh[:16].T
        reduced = np.array(result["reduced"].to_pylist())
        signs = np.sign((reduced * expected).sum(axis=0))
        scale = np.abs(centred).max()
        assert reduced * signs == pytest.approx(expected, abs=1e-9 * scale)
        residual_sq = np.square(centred).sum(axis=1) - np.square(reduced).sum(axis=1)
        assert result["residual_sq"].to_numpy() == pytest.approx(
            residual_sq, abs=1e-9 * scale**2
        )


def test_saved_pca_model_projects_queries_and_videos_identically(pocket, tmp_path):
    reduced_df = curation.reduce_vector_dimensions(*pocket, str(tmp_path))
    reduced_by_id = dict(rows(reduced_df, "video_id", "reduced"))
    query_df = create_small_table(
        pocket.spark, [(vector(4, 3),)], "embedding ARRAY<FLOAT>"
    )
    axes = PrincipalAxes.load(Store(pocket.spark, str(tmp_path)).snapshot())
    assert axes.reduce(query_df).first()["reduced"] == pytest.approx(reduced_by_id[2])


@pytest.mark.parametrize("copies", [1, 3])
def test_zero_variance_catalog_reduces_to_zeros(spark, tmp_path, copies):
    result = curation.reduce_vector_dimensions(
        spark, write_catalog(tmp_path, [vector(2)] * copies)
    )
    assert rows(result) == [(video_id, [0.0] * 16, 0.0) for video_id in range(copies)]
