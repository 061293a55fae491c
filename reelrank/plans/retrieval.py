"""Exact nearest-neighbor search jobs that query the catalog by precomputed embedding or by text.

Precomputed embeddings are included only if their length equals ``dimension``. If ``dimension`` is
None, it is inferred as the most common embedding length among the videos. Text search reuses the
catalog already in the store, including any videos added since, unless ``rebuild`` is set.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from reelrank import defaults
from reelrank.concurrency import run_concurrently
from reelrank.operators import ranking
from reelrank.operators.admission import resolve_dimension
from reelrank.operators.encoders import TOKEN_HASH, Encoder, encode_requests_once
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import COSINE, L2, Metric
from reelrank.search.neighbours import find_nearest_videos
from reelrank.sources.inputs import read_input
from reelrank.sources.store import Store
from reelrank.state import catalog, startup, vector_table


def _search_vectors(
    spark: SparkSession, data_dir: str, metric: Metric, dimension: int | None
) -> DataFrame:
    videos = read_input(spark, data_dir, "videos")
    index = ExactIndex.of_videos(videos, metric, resolve_dimension(videos, dimension))
    requests = ranking.select_valid_requests(
        read_input(spark, data_dir, "requests"), index.dimension
    )
    return ranking.search_with_titles(
        requests.withColumnRenamed("top_k", "k"), index, videos
    )


def _search_texts(
    store: Store,
    data_dir: str,
    encoder: Encoder,
    metric_kind: str,
    k: int,
    rebuild: bool,
) -> DataFrame:
    options = {"encoder": encoder, "anew": rebuild}
    _, requests = run_concurrently(
        store.spark,
        partial(startup.open_catalog, store, data_dir, catalog.VIDEOS, **options),
        partial(
            encode_requests_once, read_input(store.spark, data_dir, "requests"), encoder
        ),
    )
    return catalog.search_videos(store.snapshot(), requests, encoder, metric_kind, k)


def l2_topk(
    spark: SparkSession, data_dir: str, *, dimension: int | None = defaults.DIMENSION
) -> DataFrame:
    """Return each request's ``top_k`` videos by squared L2 distance, nearest first."""
    return _search_vectors(spark, data_dir, L2, dimension)


def cosine_topk(
    spark: SparkSession, data_dir: str, *, dimension: int | None = defaults.DIMENSION
) -> DataFrame:
    """Return each request's ``top_k`` videos by cosine similarity, most similar first."""
    return _search_vectors(spark, data_dir, COSINE, dimension)


def search_vector_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "l2",
) -> DataFrame:
    """Return each request's ``top_k`` videos from the stored vector table, using its dimension.

    Reads the table written by ``build_vector_table``, building it first if it does not exist.
    ``metric`` is ``l2`` or ``cosine``. Requests with a different dimension raise an error.
    """
    store = Store(spark, output_dir)
    requests = read_input(spark, data_dir, "requests")
    if not store.has(vector_table.VECTORS):
        with store.commit() as commit:
            vector_table.save_vectors(commit, read_input(spark, data_dir, "videos"))
    index = vector_table.build_index_for_requests(
        store.snapshot(), requests, Metric(metric)
    )
    queries = ranking.select_valid_requests(
        requests, index.dimension
    ).withColumnRenamed("top_k", "k")
    return find_nearest_videos(queries, index).select(
        "query_id", "rank", "video_id", "l2_sq", "cosine"
    )


def search_text_l2(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: Encoder = TOKEN_HASH,
    k: int = 3,
    rebuild: bool = False,
) -> DataFrame:
    """Embed and store the catalog, then return the top ``k`` videos per text query by L2."""
    return _search_texts(Store(spark, output_dir), data_dir, encoder, "l2", k, rebuild)


def search_text_cosine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: Encoder = TOKEN_HASH,
    k: int = 3,
    rebuild: bool = False,
) -> DataFrame:
    """Embed and store the catalog, then return the top ``k`` videos per text query by cosine."""
    return _search_texts(
        Store(spark, output_dir), data_dir, encoder, "cosine", k, rebuild
    )


def compare_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    dimension: int | None = defaults.DIMENSION,
) -> DataFrame:
    """Compare each request's top ``k`` videos by L2 distance and by cosine similarity, per rank.

    The rankings agree for unit vectors, so a mismatch indicates unnormalized embeddings.
    """
    videos = read_input(spark, data_dir, "videos")
    index = ExactIndex.of_videos(videos, dimension=resolve_dimension(videos, dimension))
    queries = ranking.build_fixed_k_queries(
        read_input(spark, data_dir, "requests"), k, index.dimension
    )
    # Emit one query per request and metric so that a single catalog scan serves both metrics.
    metric_queries = queries.withColumn("measure", explode(lit([L2.kind, COSINE.kind])))
    metric_queries = metric_queries.withColumn("is_l2", col("measure") == L2.kind)
    hits = find_nearest_videos(metric_queries, index)

    def value_for_metric(is_l2: bool, column: str) -> Column:
        return F.max(when(col("is_l2") == is_l2, col(column)))

    comparison = hits.groupBy("query_id", "rank").agg(
        value_for_metric(True, "video_id").alias("l2_video_id"),
        value_for_metric(True, "l2_sq").alias("l2_sq"),
        value_for_metric(False, "video_id").alias("cosine_video_id"),
        value_for_metric(False, "cosine").alias("cosine"),
    )
    return comparison.withColumn(
        "same_video", col("l2_video_id") == col("cosine_video_id")
    )
