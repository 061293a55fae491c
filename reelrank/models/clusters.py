"""K-means clustering of videos, run to convergence with no empty clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc

from reelrank import defaults
from reelrank.functions.matrices import to_matrix, to_vectors
from reelrank.functions.vectors import l2_sq, mean_vector
from reelrank.operators.admission import filter_valid_embeddings
from reelrank.operators.skew import spread
from reelrank.search.kernel import best_matches
from reelrank.search.metrics import L2
from reelrank.sources.scratch import materialize
from reelrank.sources.small_tables import matrix_to_table

# K-means has converged when at most this fraction of videos would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.015
_MAX_ITERATIONS = 200


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest ``cluster`` and its ``l2_sq`` for each valid embedding."""
    items = pa.table({"item": np.arange(len(centroids), dtype=np.int32)})
    items = items.append_column("embedding", to_vectors(centroids))

    @arrow_udf("cluster INT, l2_sq DOUBLE")
    def assign_cluster(embedding: pa.Array) -> pa.Array:
        row_ids = np.arange(len(embedding))
        queries = pa.table(
            {"probe": row_ids, "k": np.ones_like(row_ids), "embedding": embedding}
        )
        nearest = (
            best_matches(queries, items, L2).sort_by("probe").select(["item", "l2_sq"])
        )
        return (
            nearest.rename_columns(["cluster", "l2_sq"])
            .to_struct_array()
            .combine_chunks()
        )

    return assign_cluster("embedding")


def _run_kmeans(
    points: DataFrame, seeds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Converge on ``k`` non-empty clusters and return the final seeds and cluster means."""
    for _ in range(_MAX_ITERATIONS):
        assigned = materialize(points.withColumn("home", nearest_centroid(seeds)))
        mean = mean_vector("embedding", seeds.shape[1], "videos").alias("mean")
        clusters = (
            assigned.groupBy("home.cluster").agg(mean).toArrow().sort_by("cluster")
        )
        means = to_matrix(clusters["mean"])
        if len(means) < k:
            farthest_points = assigned.orderBy(desc("home.l2_sq"), "embedding").limit(
                k - len(means)
            )
            seeds = np.vstack(
                [means, to_matrix(farthest_points.toArrow()["embedding"])]
            )
            continue
        is_reassigned = (
            nearest_centroid(means)["cluster"] != col("home.cluster")
        ).cast("int")
        reassignments = assigned.select(
            "videos", (is_reassigned * col("videos")).alias("moving")
        )
        if (
            reassignments.agg(F.sum("moving") / F.sum("videos")).first()[0]
            <= _REASSIGNMENT_TOLERANCE
        ):
            return seeds, means
        seeds = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def fit_clusters(
    videos: DataFrame, k: int, dimension: int = defaults.DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Group videos with valid embeddings into ``k`` clusters, capped at one per distinct vector.

    Returns the assignments (``cluster`` and ``l2_sq`` to its centroid) and the centroid table.
    """
    videos = filter_valid_embeddings(videos, dimension)
    points = materialize(
        spread(videos.groupBy("embedding").agg(count("*").alias("videos")))
    )
    if points.count() <= k:
        distinct_embeddings = points.orderBy("embedding").toArrow()["embedding"]
        seeds = means = to_matrix(distinct_embeddings).reshape(-1, dimension)
    else:
        kmeans = KMeans(k=max(k, 2), weightCol="videos", maxIter=20, seed=0)
        model = kmeans.fit(points.withColumn("features", array_to_vector("embedding")))
        seeds, means = _run_kmeans(points, np.array(model.clusterCenters()[:k]), k)

    centroids = matrix_to_table(videos.sparkSession, means).toDF("cluster", "centre")
    clustered_videos = spread(videos).withColumn(
        "cluster", nearest_centroid(seeds)["cluster"]
    )
    assignments = clustered_videos.join(broadcast(centroids), "cluster", "left").select(
        "video_id", "cluster", l2_sq("embedding", "centre").alias("l2_sq")
    )
    return assignments, centroids
