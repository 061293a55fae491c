"""Two-stage recommendation: retrieve a candidate pool by distance, then re-rank it by score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from reelrank import defaults
from reelrank.functions import vectors
from reelrank.operators.popularity import with_popularity
from reelrank.operators.skew import (
    find_hot_keys,
    join_with_hot_keys,
    prefilter_by_keys,
    salted_join,
)
from reelrank.search.exact import ExactIndex
from reelrank.search.neighbours import Index, find_nearest_videos

RESULT_COLUMNS = (
    "query_id",
    "rank",
    "video_id",
    "title",
    "category",
    "l2_sq",
    "final_score",
)


def _round_for_comparison(column: str, decimals: int | None) -> Column:
    return col(column) if decimals is None else F.round(column, decimals)


@dataclass(frozen=True)
class Blend:
    """The re-ranking score, ``cosine + weight * popularity``, and its sort order.

    If ``decimals`` is set, scores and distances that are equal after rounding count as ties. A
    ``formula`` over ``cosine`` and ``popularity_score`` overrides the weighted sum.
    """

    weight: Column | float = defaults.POPULARITY_WEIGHT
    decimals: int | None = None
    formula: Column | None = None

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``final_score``, using the default popularity if ``popularity_score`` is absent."""
        if self.formula is not None:
            return candidates.withColumn("final_score", self.formula)
        has_popularity = "popularity_score" in candidates.columns
        popularity = (
            col("popularity_score")
            if has_popularity
            else lit(defaults.DEFAULT_POPULARITY)
        )
        return candidates.withColumn(
            "final_score", col("cosine") + self.weight * popularity
        )

    @property
    def order(self) -> list[Column]:
        """Sort order: score descending, then distance and video id ascending, with nulls last."""
        score, distance = (
            _round_for_comparison(name, self.decimals)
            for name in ("final_score", "l2_sq")
        )
        return [score.desc_nulls_last(), distance.asc_nulls_last(), col("video_id")]


DEFAULT_BLEND = Blend()


def _skip_reason(dimension: int) -> Column:
    is_invalid = ~vectors.is_valid_vector("embedding", dimension)
    return when(col("top_k") < 1, "bad_top_k").when(is_invalid, "unusable_embedding")


def select_valid_requests(
    requests: DataFrame, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Return the ``query_id``, ``embedding`` and ``top_k`` (or its default) of valid requests."""
    top_k = coalesce("top_k", lit(defaults.TOP_K)).cast("bigint").alias("top_k")
    return requests.filter(_skip_reason(dimension).isNull()).select(
        "query_id", "embedding", top_k
    )


def select_skipped_requests(
    requests: DataFrame, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Return the ``query_id`` and skip ``reason`` of each invalid request."""
    validated = requests.select("query_id", _skip_reason(dimension).alias("reason"))
    return validated.filter(col("reason").isNotNull())


def build_pool_queries(
    requests: DataFrame, pool_factor: int = defaults.POOL_FACTOR
) -> DataFrame:
    """Convert valid requests to search queries for ``pool_factor * top_k`` videos."""
    return requests.withColumn("k", pool_factor * col("top_k"))


def build_fixed_k_queries(
    requests: DataFrame, k: int, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Convert requests with a valid embedding to queries for ``k`` videos, ignoring ``top_k``."""
    if k < 1:
        raise ValueError(f"a search must ask for at least one video, not {k}")
    valid_requests = requests.filter(vectors.is_valid_vector("embedding", dimension))
    return valid_requests.select("query_id", "embedding", lit(k).alias("k"))


def retrieve_pools(queries: DataFrame, index: Index) -> DataFrame:
    """Retrieve each query's candidate pool: its ``k`` nearest videos, numbered by ``pool_rank``."""
    return find_nearest_videos(queries, index).withColumnRenamed("rank", "pool_rank")


def search_with_titles(
    queries: DataFrame, index: ExactIndex, videos: DataFrame
) -> DataFrame:
    """Return each query's nearest videos with titles and the index's metric, without re-ranking."""
    metric_col = "l2_sq" if index.metric.kind == "l2" else "cosine"
    hits = salted_join(
        find_nearest_videos(queries, index),
        videos.select("video_id", "title"),
        "video_id",
    )
    return hits.select("query_id", "rank", "video_id", "title", metric_col)


def describe(candidates: DataFrame, videos: DataFrame, totals: DataFrame) -> DataFrame:
    """Enrich each candidate with ``popularity_score`` and all columns of ``videos``.

    If the catalog has no ``category`` column, it defaults to an empty string. Columns that the
    caller does not select, notably embeddings, are pruned and never read.
    """
    if "category" not in videos.columns:
        videos = videos.withColumn("category", lit(""))
    catalog = with_popularity(
        *(prefilter_by_keys(df, candidates, "video_id") for df in (videos, totals))
    )
    return salted_join(candidates, catalog.drop("logged_total"), "video_id")


def rerank_pools(
    pools: DataFrame, blend: Blend = DEFAULT_BLEND, *variant_cols: str
) -> DataFrame:
    """Score each pool and add ``rank`` per query and ``variant_cols``, keeping all rows.

    A pool is a small multiple of its request's ``top_k``, so it fits in one window partition.
    """
    rank_window = Window.partitionBy("query_id", *variant_cols).orderBy(*blend.order)
    return blend.score(pools).withColumn("rank", row_number().over(rank_window))


def is_in_top_k() -> Column:
    """Return whether a re-ranked candidate is within its request's ``top_k``."""
    return col("rank") <= col("top_k")


def recommend_videos(
    queries: DataFrame,
    index: Index,
    videos: DataFrame,
    totals: DataFrame,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Return the ``top_k`` re-ranked candidates for each query from :func:`build_pool_queries`.

    Both cutoffs matter: a video outside the pool is never recommended, however popular it is.
    """
    pools = describe(retrieve_pools(queries, index), videos, totals)
    return rerank_pools(pools, blend).filter(is_in_top_k()).select(*RESULT_COLUMNS)


def merge_pools(
    first: DataFrame, second: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Merge the pools from two disjoint video sets, matching a single search over their union."""
    distance_window = Window.partitionBy("query_id").orderBy(
        _round_for_comparison("l2_sq", decimals), "video_id"
    )
    merged = first.unionByName(second).withColumn(
        "pool_rank", row_number().over(distance_window)
    )
    return merged.filter(col("pool_rank") <= defaults.POOL_FACTOR * col("top_k"))


def compute_pair_metrics(
    pairs: DataFrame,
    requests: DataFrame,
    videos: DataFrame,
    how: str = "inner",
    dimension: int = defaults.DIMENSION,
) -> DataFrame:
    """Add ``l2_sq`` and ``cosine`` to each (``query_id``, ``video_id``) pair.

    A pair with an unmatched id or an invalid embedding is dropped, or gets nulls if ``how`` is
    ``"left"``.
    """
    joined = pairs
    for table, key in ((requests, "query_id"), (videos, "video_id")):
        valid_rows = prefilter_by_keys(table, pairs, key).filter(
            vectors.is_valid_vector("embedding", dimension)
        )
        embeddings = valid_rows.select(key, col("embedding").alias(f"vector_of_{key}"))
        joined = join_with_hot_keys(
            joined, embeddings, [key], find_hot_keys(pairs, [key]), how
        )
    vector_cols = "vector_of_query_id", "vector_of_video_id"
    metrics = vectors.l2_sq(*vector_cols).alias("l2_sq"), vectors.cosine(
        *vector_cols
    ).alias("cosine")
    return joined.select(*pairs.columns, *metrics)
