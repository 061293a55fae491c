"""Recommendation jobs: nearest-neighbour retrieval followed by re-ranking with popularity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelrank import defaults
from reelrank.concurrency import run_concurrently
from reelrank.operators import ranking
from reelrank.operators.admission import (
    select_accepted_videos,
    validate_submissions,
    resolve_dimension,
)
from reelrank.operators.encoders import TOKEN_HASH, Encoder, encode_requests_once
from reelrank.operators.ordering import add_row_numbers
from reelrank.operators.popularity import look_up_popularity, compute_watch_totals
from reelrank.operators.replay import recommend_as_of_arrival
from reelrank.operators.skew import materialize_if_large
from reelrank.search.duplicates import find_duplicate_groups
from reelrank.search.exact import ExactIndex
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store
from reelrank.state import lists, startup
from reelrank.state.catalog import recommend_for_requests


def recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pool_factor: int = defaults.POOL_FACTOR,
    weight: float = defaults.POPULARITY_WEIGHT,
    dimension: int | None = defaults.DIMENSION,
) -> DataFrame:
    """Re-rank each request's ``pool_factor * top_k`` nearest videos and return the best ``top_k``.

    Writes ``recommendations`` and ``skipped_requests``, which records why each request was skipped.
    If ``dimension`` is None, the most common embedding dimension among the videos is used.
    """
    requests, videos = (
        read_input(spark, data_dir, name) for name in ("requests", "videos")
    )
    dimension = resolve_dimension(videos, dimension)
    recommendations = ranking.recommend_videos(
        ranking.build_pool_queries(
            ranking.select_valid_requests(requests, dimension), pool_factor
        ),
        ExactIndex.of_videos(videos, dimension=dimension),
        videos,
        compute_watch_totals(read_log(spark, data_dir)),
        ranking.Blend(weight),
    )
    snapshot = Store(spark, output_dir).publish(
        recommendations=recommendations,
        skipped_requests=ranking.select_skipped_requests(requests, dimension),
    )
    return snapshot.read("recommendations")


def recommend_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: Encoder = TOKEN_HASH,
    rebuild: bool = True,
) -> DataFrame:
    """Run the full pipeline as one batch: embed and store the catalog, then serve text queries.

    If ``rebuild`` is False, the existing catalog in ``output_dir`` is used.
    """
    store = Store(spark, output_dir)
    steps = [
        partial(encode_requests_once, read_input(spark, data_dir, "requests"), encoder)
    ]
    if rebuild:
        steps.append(partial(startup.rebuild_catalog, store, data_dir, encoder))
    requests = run_concurrently(spark, *steps)[0]
    snapshot = store.publish(
        recommendations=recommend_for_requests(store.snapshot(), requests, encoder),
        skipped_requests=ranking.select_skipped_requests(requests, encoder.dimension),
    )
    return snapshot.read("recommendations")


def recommend_fixed_pool(
    spark: SparkSession, data_dir: str, *, pool_size: int = 5, result_size: int = 3
) -> DataFrame:
    """Re-rank a fixed-size candidate pool for every request, ignoring its ``top_k``.

    This offline job exists to show the effect of popularity, so the watch log is required.
    """
    videos = read_input(spark, data_dir, "videos")
    totals = compute_watch_totals(read_input(spark, data_dir, "interactions"))
    queries = ranking.build_fixed_k_queries(
        read_input(spark, data_dir, "requests"), pool_size
    )
    pools = ranking.retrieve_pools(queries, ExactIndex.of_videos(videos))
    ranked = ranking.rerank_pools(ranking.describe(pools, videos, totals))
    return ranked.filter(col("rank") <= result_size).select(
        "query_id",
        "rank",
        "video_id",
        "title",
        "pool_rank",
        "popularity_score",
        "final_score",
    )


def recommend_without_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from a deduplicated catalog, so each re-upload group appears at most once per list.

    The video with the lowest id represents its group and takes the group's total watch count.
    """
    videos = read_input(spark, data_dir, "videos")
    reuploads = materialize(
        find_duplicate_groups(videos).filter(col("video_id") != col("group_id"))
    )
    originals = videos.join(reuploads, "video_id", "left_anti")
    totals = (
        compute_watch_totals(read_log(spark, data_dir))
        .join(reuploads, "video_id", "left")
        .groupBy(coalesce("group_id", "video_id").alias("video_id"))
        .agg(F.sum("total").alias("total"))
    )
    queries = ranking.build_pool_queries(
        ranking.select_valid_requests(read_input(spark, data_dir, "requests"))
    )
    return ranking.recommend_videos(
        queries, ExactIndex.of_videos(originals), videos, totals
    )


def retrieve_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pool_size: int = 20,
    dimension: int | None = defaults.DIMENSION,
) -> DataFrame:
    """Retrieve each request's nearest videos and their catalog columns for a downstream re-ranker.

    The stored ``candidates`` table also includes both embeddings and any extra catalog columns.
    """
    videos = read_input(spark, data_dir, "videos", further_columns=True)
    index = ExactIndex.of_videos(videos, dimension=resolve_dimension(videos, dimension))
    requests = read_input(spark, data_dir, "requests")
    queries = ranking.build_fixed_k_queries(requests, pool_size, index.dimension)
    pools = ranking.retrieve_pools(
        queries.withColumn("query_embedding", col("embedding")), index
    )
    candidates = ranking.describe(
        pools, videos, compute_watch_totals(read_log(spark, data_dir))
    )
    snapshot = Store(spark, output_dir).publish(
        candidates=candidates.withColumnRenamed("pool_rank", "rank")
    )
    return snapshot.read("candidates").select(
        "query_id", "rank", "video_id", "title", "category", "popularity_score", "l2_sq"
    )


def _load_feedback_pairs(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    pairs = (
        read_input(spark, data_dir, "feedback")
        .select("query_id", "video_id")
        .distinct()
    )
    requests, videos = (
        read_input(spark, data_dir, name) for name in ("requests", "videos")
    )
    return ranking.compute_pair_metrics(
        materialize_if_large(pairs), requests, videos, how
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request-video pairs in the feedback table using the default popularity."""
    return ranking.DEFAULT_BLEND.score(_load_feedback_pairs(spark, data_dir, "inner"))


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the candidate lists in the feedback table without truncating them.

    Candidates that cannot be scored are ranked last.
    """
    pair_metrics = materialize_if_large(_load_feedback_pairs(spark, data_dir, "left"))
    candidates = look_up_popularity(
        pair_metrics, compute_watch_totals(read_log(spark, data_dir))
    )
    blend = ranking.DEFAULT_BLEND
    ranked = add_row_numbers(blend.score(candidates), ["query_id"], blend.order, "rank")
    return ranked.select("query_id", "video_id", "final_score", col("rank").cast("int"))


def replay_calls_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time recommendations from the catalog and popularity as of each request."""
    videos = read_input(spark, data_dir, "videos")
    recommendations = recommend_as_of_arrival(
        read_input(spark, data_dir, "requests"),
        videos,
        materialize_if_large(compute_watch_totals(read_log(spark, data_dir))),
        select_accepted_videos(
            validate_submissions(
                read_input(spark, data_dir, "video_submissions"), videos
            )
        ),
        read_input(spark, data_dir, "watch_events"),
    )
    return recommendations.select(
        "query_id", "rank", "video_id", "popularity_score", "l2_sq", "final_score"
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored lists with new videos and events, and return the rank changes.

    The first run stores the lists for its requests. Later runs search only new videos, since the
    stored pools already hold the best existing candidates. The lists track their own progress,
    so it does not matter which other jobs have already applied the same calls to the store.
    """
    store = Store(spark, output_dir)
    if not store.has(lists.RANKED_LISTS):
        queries = ranking.build_pool_queries(
            ranking.select_valid_requests(read_input(spark, data_dir, "requests"))
        )
        videos = read_input(spark, data_dir, "videos")
        log = read_log(spark, data_dir)
        with store.commit() as commit:
            lists.build_lists(commit, queries, videos, compute_watch_totals(log))

    startup.apply_events(store, data_dir, batches=1)
    submissions = read_input(spark, data_dir, "video_submissions")
    new_videos = select_accepted_videos(
        validate_submissions(submissions, store.read(lists.SEARCHED_VIDEOS))
    )
    if not lists.lists_are_up_to_date(store.snapshot()) or not new_videos.isEmpty():
        with store.commit() as commit:
            lists.refresh_lists(commit, new_videos)
    return store.read(lists.LIST_CHANGES)
