"""Jobs that evaluate how popularity, pool size and catalog coverage affect recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from reelrank import defaults
from reelrank.operators import ranking
from reelrank.operators.experiments import assign_arms, compare_arms
from reelrank.operators.popularity import look_up_popularity, compute_watch_totals
from reelrank.operators.skew import salted_join
from reelrank.search.coverage import count_good_matches
from reelrank.search.exact import ExactIndex
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store


def _load_candidate_pools(
    spark: SparkSession, data_dir: str, pool_factor: int = defaults.POOL_FACTOR
) -> DataFrame:
    requests = ranking.select_valid_requests(read_input(spark, data_dir, "requests"))
    index = ExactIndex.of_videos(read_input(spark, data_dir, "videos"))
    pools = ranking.retrieve_pools(
        ranking.build_pool_queries(requests, pool_factor), index
    )
    return look_up_popularity(pools, compute_watch_totals(read_log(spark, data_dir)))


def _explode_settings(
    df: DataFrame, setting_col: str, values: Sequence[float]
) -> DataFrame:
    """Replicate each row once per distinct setting value."""
    return df.withColumn(setting_col, explode(lit(sorted(set(values)))))


def _fill_missing_settings(
    summary: DataFrame, setting_col: str, values: Sequence[float]
) -> DataFrame:
    """Return one summary row per setting, with zero counts for settings that have no data."""
    settings = _explode_settings(
        summary.sparkSession.range(1, numPartitions=1), setting_col, values
    ).drop("id")
    count_cols = [column for column, dtype in summary.dtypes if dtype == "bigint"]
    return settings.join(summary, setting_col, "left").fillna(0, count_cols)


def rerank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's top-k results before and after re-ranking with popularity."""
    in_top_k_before = col("pool_rank") <= col("top_k")
    in_top_k_after = ranking.is_in_top_k()
    cosine = col("cosine")
    popularity = col("popularity_score")
    return (
        ranking.rerank_pools(_load_candidate_pools(spark, data_dir))
        .groupBy("query_id")
        .agg(
            count_if(in_top_k_after & ~in_top_k_before).cast("int").alias("promoted"),
            (min_by("pool_rank", "rank") > 1).alias("top_changed"),
            avg(when(in_top_k_before, cosine)).alias("cosine_before"),
            avg(when(in_top_k_after, cosine)).alias("cosine_after"),
            avg(when(in_top_k_before, popularity)).alias("popularity_before"),
            avg(when(in_top_k_after, popularity)).alias("popularity_after"),
        )
    )


def pool_size_sweep(
    spark: SparkSession, data_dir: str, *, factors: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compare recommendations from several candidate pool sizes against the default size.

    Smaller pools are prefixes of the largest, so the catalog is searched only once.
    """
    all_factors = [*factors, defaults.POOL_FACTOR]
    pools = _explode_settings(
        _load_candidate_pools(spark, data_dir, max(all_factors)),
        "pool_factor",
        all_factors,
    )
    in_pool = col("pool_rank") <= col("pool_factor") * col("top_k")
    ranked = ranking.rerank_pools(
        pools.filter(in_pool), ranking.DEFAULT_BLEND, "pool_factor"
    )
    in_default_results = array_contains("listed_by", defaults.POOL_FACTOR)
    summary = (
        ranked.filter(ranking.is_in_top_k())
        .groupBy("query_id", "video_id", "cosine", "popularity_score")
        .agg(collect_list("pool_factor").alias("listed_by"))
        .withColumn("pool_factor", explode("listed_by"))
        .groupBy("pool_factor")
        .agg(
            count("*").alias("result_rows"),
            count_distinct("video_id").alias("distinct_videos"),
            count_if(in_default_results).alias("shared_with_default"),
            avg("cosine").alias("mean_cosine"),
            avg("popularity_score").alias("mean_popularity"),
        )
    )
    return _fill_missing_settings(summary, "pool_factor", factors)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each video is retrieved, recommended and ranked first, including zeros."""
    counts = (
        ranking.rerank_pools(_load_candidate_pools(spark, data_dir))
        .groupBy("video_id")
        .agg(
            count("*").alias("times_retrieved"),
            count_if(ranking.is_in_top_k()).alias("times_listed"),
            count_if(col("rank") == 1).alias("times_first"),
        )
    )
    videos = read_input(spark, data_dir, "videos").select("video_id")
    return videos.join(counts, "video_id", "left").fillna(0, counts.columns[1:])


def query_coverage(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.6
) -> DataFrame:
    """Flag requests with fewer than ``top_k`` catalog matches at or above ``min_cosine``."""
    match_counts = count_good_matches(
        ranking.select_valid_requests(read_input(spark, data_dir, "requests")),
        ExactIndex.of_videos(read_input(spark, data_dir, "videos")),
        min_cosine,
    )
    underserved = (col("good_matches") < col("top_k")).alias("underserved")
    return match_counts.select("query_id", "best_cosine", "good_matches", underserved)


def evaluate_blend_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (0.0, 0.0002, 0.002, 0.02, 0.2),
    hit_depth: int = 5,
) -> DataFrame:
    """Compute mean reciprocal rank and hit rate from click feedback for each popularity weight.

    A request's top clicked video is ranked by counting the candidates ahead of it, avoiding a sort.
    """
    weights = [float(weight) for weight in weights]
    judgments = (
        read_input(spark, data_dir, "feedback")
        .dropna(subset="clicked")
        .groupBy("query_id", "video_id")
        .agg(bool_or("clicked").alias("relevant"))
    )
    requests, videos = (
        read_input(spark, data_dir, name) for name in ("requests", "videos")
    )
    judgments = look_up_popularity(
        judgments, compute_watch_totals(read_log(spark, data_dir))
    )
    candidates = materialize(ranking.compute_pair_metrics(judgments, requests, videos))

    score = col("final_score")
    sort_key = struct(
        score.isNull().alias("last"), (-score).alias("cost"), "l2_sq", "video_id"
    )
    scored = ranking.Blend(col("weight")).score(
        _explode_settings(candidates, "weight", weights)
    )
    entries = scored.select(
        "query_id", "weight", "relevant", sort_key.alias("standing")
    )
    group_keys = ["query_id", "weight"]
    first_clicked = (
        entries.filter("relevant")
        .groupBy(*group_keys)
        .agg(F.min("standing").alias("bar"))
    )
    summary = (
        salted_join(entries, first_clicked, group_keys)
        .groupBy(*group_keys)
        .agg(count_if(col("standing") <= col("bar")).alias("place"))
        .groupBy("weight")
        .agg(
            count("*").alias("judged_requests"),
            avg(1 / col("place")).alias("mean_reciprocal_rank"),
            avg((col("place") <= hit_depth).cast("double")).alias("hit_rate"),
        )
    )
    return _fill_missing_settings(summary, "weight", weights)


def ab_test_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = "trial",
) -> DataFrame:
    """Split users into two arms and compare their new events, adjusted for prior activity (CUPED).

    The arm assignments are written to ``experiment_arms``.
    """
    arms = assign_arms(read_input(spark, data_dir, "users"), experiment)
    arms = (
        Store(spark, output_dir).publish(experiment_arms=arms).read("experiment_arms")
    )
    events = read_input(spark, data_dir, "watch_events")
    return compare_arms(arms, before=read_log(spark, data_dir), during=events)
