"""Test the recommendation logic on a catalog small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from reelrank.operators import ranking
from reelrank.operators.popularity import compute_watch_totals, with_popularity
from reelrank.plans import popularity, recommendation, retrieval
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from tests.support.brute_force import collect_ranked_lists
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    INVALID_VECTORS,
    make_minimal_tables,
    vector,
    write_tables,
)


def get_ranked_video_ids(result_df) -> dict[int, list[int]]:
    ranked_lists = collect_ranked_lists(result_df.toArrow(), "query_id")
    return {
        query_id: [entry["video_id"] for entry in entries]
        for query_id, entries in ranked_lists.items()
    }


def test_results_are_limited_to_candidate_pool(pocket):
    assert get_ranked_video_ids(recommendation.recommend(*pocket)) == {
        101: [4],
        102: [4, 1],
        103: [3, 4, 2],
        110: [3, 4, 2, 1, 5, 6, 7],
    }


def test_distances_are_squared_and_scores_include_popularity(pocket):
    full_ranking_df = recommendation.recommend(*pocket).filter("query_id = 110")
    distances = [0, 18, 20, 2, 81, 2, 4]
    scores = [1.02, 1.1, 2.6, 1.2, 1.02, 0.02, -1]
    expected = list(zip(range(1, 8), distances, scores))
    assert_same_rows(
        rows(full_ranking_df, "video_id", "l2_sq", "final_score"), expected
    )


def test_pool_size_and_weight_are_configurable(pocket):
    assert get_ranked_video_ids(recommendation.recommend(*pocket, pool_factor=6))[
        101
    ] == [3]
    assert get_ranked_video_ids(recommendation.recommend(*pocket, weight=0.0))[101] == [
        1
    ]
    fixed_pool_df = recommendation.recommend_fixed_pool(
        *pocket, pool_size=2, result_size=1
    )
    assert set(map(tuple, get_ranked_video_ids(fixed_pool_df).values())) == {(4,)}


def test_skipped_requests_are_stored_with_their_reason(spark, tmp_path):
    invalid_requests = [
        (n, "", 3, embedding) for n, embedding in enumerate(INVALID_VECTORS)
    ]
    requests = [*invalid_requests, (20, "", 0, vector(1)), (21, "", None, vector(1))]
    folder = write_tables(tmp_path, **{**make_minimal_tables(), "requests": requests})
    store = Store(spark, str(tmp_path / "out"))
    assert (
        rows(recommendation.recommend(spark, folder, store.root), "query_id")
        == [(21,)] * 5
    )
    assert rows(store.read("skipped_requests")) == [
        *((request[0], "unusable_embedding") for request in invalid_requests),
        (20, "bad_top_k"),
    ]


def test_zero_vectors_are_retrieved_but_ranked_last(spark, tmp_path):
    videos = [(1, "", "", vector()), (2, "", "", vector(-3)), (3, "", "", vector(5))]
    requests = [(1, "", 3, vector(1)), (2, "", 3, vector())]
    folder = write_tables(tmp_path, videos=videos, requests=requests)
    assert get_ranked_video_ids(recommendation.recommend(spark, folder)) == {
        1: [3, 2, 1],
        2: [1, 2, 3],
    }
    assert get_ranked_video_ids(retrieval.cosine_topk(spark, folder)) == {
        1: [3, 2, 1],
        2: [1, 2, 3],
    }


def test_missing_log_falls_back_to_default_popularity(spark, tmp_path):
    tables = make_minimal_tables()
    folder = write_tables(
        tmp_path, videos=tables["videos"], requests=tables["requests"]
    )
    assert set(
        rows(popularity.catalog_popularity(spark, folder), "popularity_score")
    ) == {(1,)}
    assert get_ranked_video_ids(recommendation.recommend(spark, folder))[101] == [1]
    with pytest.raises(FileNotFoundError, match="interactions"):
        recommendation.recommend_fixed_pool(spark, folder)


@pytest.mark.parametrize(
    "job",
    [
        recommendation.recommend,
        recommendation.recommend_from_text,
        retrieval.search_text_cosine,
    ],
)
def test_missing_videos_table_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="videos"):
        job(spark, write_tables(tmp_path, requests=make_minimal_tables()["requests"]))


def test_stale_popularity_column_is_replaced(pocket):
    stale_df = read_input(*pocket, "videos").withColumn("popularity_score", lit(-9.5))
    refreshed_df = with_popularity(stale_df, compute_watch_totals(read_log(*pocket)))
    assert refreshed_df.columns.count("popularity_score") == 1
    scores = [score for _, score in rows(refreshed_df, "video_id", "popularity_score")]
    assert scores == [1, 15, 100, 60, 1, 1, 0]


def test_missing_category_column_defaults_to_empty_string(pocket):
    candidates_df = create_small_table(pocket.spark, [(2,)], "video_id BIGINT")
    videos_df = read_input(*pocket, "videos").drop("category")
    enriched_df = ranking.describe(
        candidates_df, videos_df, compute_watch_totals(read_log(*pocket))
    )
    assert rows(enriched_df, "category", "popularity_score") == [("", 15)]


def test_stored_candidates_keep_embeddings_and_extra_columns(pocket, tmp_path):
    folder = write_tables(tmp_path, requests=[(1, "", None, vector(1, 0))])
    videos_df = read_input(*pocket, "videos").withColumn(
        "seconds", col("video_id") * 60
    )
    videos_df.write.parquet(f"{folder}/videos.parquet")
    store = Store(pocket.spark, str(tmp_path / "out"))
    recommendation.retrieve_candidates(pocket.spark, folder, store.root, pool_size=2)
    assert rows(
        store.read("candidates"), "rank", "seconds", "query_embedding", "embedding"
    ) == [
        (1, 60, vector(1, 0), vector(1, 0)),
        (2, 240, vector(1, 0), vector(0, 1)),
    ]


def test_reuploads_are_deduplicated_and_watch_counts_summed(spark, tmp_path):
    embeddings = [vector(1), vector(1), vector(2, 0.01), vector(1, 1), vector(), None]
    folder = write_tables(
        tmp_path,
        videos=[
            (video_id, "", "", v) for video_id, v in enumerate(embeddings, start=1)
        ],
        interactions=[(9, 2, 10), (9, 3, 40)],
        requests=[(1, "", 4, vector(1))],
    )
    result_df = recommendation.recommend_without_reuploads(spark, folder)
    expected = [(1, 1, 2.0), (2, 4, 0.5**0.5 + 0.02), (3, 5, None)]
    assert_same_rows(rows(result_df, "rank", "video_id", "final_score"), expected)


def test_replayed_request_sees_only_earlier_calls(any_session, tmp_path):
    folder = write_tables(
        tmp_path,
        videos=[(1, "", "", vector(0, 1))],
        video_submissions=[(15, 2, "", "", None), (30, 2, "", "", vector(1))],
        watch_events=[(5, 9, 2, 40), (20, 9, 1, 7), (45, 9, 2, None)],
        requests=[(query_id, "", 1, vector(1)) for query_id in (10, 20, 25, 40, 50)],
    )
    result_df = recommendation.replay_calls_in_order(any_session, folder)
    assert rows(result_df, "query_id", "video_id", "popularity_score") == [
        (10, 1, 1),
        (20, 1, 1),
        (25, 1, 7),
        (40, 2, 40),
        (50, 2, 41),
    ]
