"""Catalog curation jobs: orphaned ids, near-duplicates, category outliers and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelrank.functions.fields import total_watch_count
from reelrank.models.categories import find_miscategorised_videos
from reelrank.models.clusters import fit_clusters
from reelrank.models.principal_axes import PrincipalAxes
from reelrank.operators.admission import filter_valid_embeddings
from reelrank.search.duplicates import (
    MIN_COSINE,
    find_duplicate_groups,
    find_near_duplicate_pairs,
)
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.store import Store


def audit_unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user and video ids in the watch log that are missing from their dimension tables."""
    log = read_log(spark, data_dir)

    def find_unknown_ids(entity: str) -> DataFrame:
        join_key = col(f"{entity}_id").alias("id")
        aggregates = count("*").alias("log_rows"), total_watch_count().alias("watches")
        logged_ids = (
            log.groupBy(join_key).agg(*aggregates).filter(col("id").isNotNull())
        )
        known_ids = read_input(spark, data_dir, f"{entity}s").select(join_key)
        return logged_ids.join(known_ids, "id", "left_anti").select(
            lit(entity).alias("kind"), "*"
        )

    return find_unknown_ids("user").union(find_unknown_ids("video"))


def near_duplicate_videos(
    spark: SparkSession, data_dir: str, *, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """List pairs of videos with near-identical embeddings, i.e. re-uploads under a new id."""
    return find_near_duplicate_pairs(read_input(spark, data_dir, "videos"), min_cosine)


def duplicate_video_groups(
    spark: SparkSession, data_dir: str, *, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Group near-duplicates into connected components, each labelled by its lowest video id."""
    return find_duplicate_groups(read_input(spark, data_dir, "videos"), min_cosine)


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos that are closer to another category's centroid than to their own."""
    return find_miscategorised_videos(read_input(spark, data_dir, "videos"))


def cluster_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 32,
) -> DataFrame:
    """Cluster videos by embedding similarity and write the centroids to ``cluster_centres``."""
    assignments, centroids = fit_clusters(
        read_input(spark, data_dir, "videos"), clusters
    )
    Store(spark, output_dir).publish(cluster_centres=centroids)
    return assignments


def reduce_vector_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    components: int = 16,
) -> DataFrame:
    """Reduce the dimensionality of the catalog embeddings with PCA and save the principal axes."""
    videos = filter_valid_embeddings(read_input(spark, data_dir, "videos")).select(
        "video_id", "embedding"
    )
    pca = PrincipalAxes.fit(videos, components)
    with Store(spark, output_dir).commit() as commit:
        pca.save(commit)
    return pca.reduce(videos).drop("embedding")
