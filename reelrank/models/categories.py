"""Nearest-centroid classification of video categories from embeddings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from reelrank import defaults
from reelrank.functions.vectors import cosine, mean_vector, norm
from reelrank.operators.admission import (
    filter_categorised_videos,
    filter_nonzero_embeddings,
)
from reelrank.operators.skew import materialize_if_large, salted_join
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import COSINE
from reelrank.search.neighbours import search_top_k, find_nearest_videos
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Commit, Snapshot

_TABLE = "category_centres"


def find_miscategorised_videos(
    videos: DataFrame, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Return videos that are more similar to another category's centroid than to their own."""
    videos = filter_categorised_videos(
        filter_nonzero_embeddings(videos, dimension)
    ).select("video_id", "category", "embedding")
    means = videos.groupBy("category").agg(
        mean_vector("embedding", dimension).alias("embedding")
    )
    centroids = filter_nonzero_embeddings(materialize(means), dimension)
    queries = videos.select(col("video_id").alias("probe"), "embedding")
    nearest_categories = search_top_k(
        queries.withColumn("k", lit(1).cast("bigint")),
        ExactIndex(centroids.withColumnRenamed("category", "item"), COSINE, dimension),
    ).select(
        col("probe").alias("video_id"),
        col("item").alias("nearest_category"),
        col("cosine").alias("nearest_cosine"),
    )
    mismatched = videos.join(nearest_categories, "video_id").filter(
        col("category") != col("nearest_category")
    )
    own_centroids = centroids.withColumnRenamed("embedding", "centre")
    return (
        salted_join(materialize_if_large(mismatched), own_centroids, "category")
        .withColumn("own_cosine", cosine("embedding", "centre"))
        .filter(col("nearest_cosine") > col("own_cosine"))
        .select(
            "video_id", "category", "own_cosine", "nearest_category", "nearest_cosine"
        )
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """Nearest-centroid category classifier using cosine similarity.

    ``centres`` is a DataFrame with one centroid per category, so it scales to any number of them.
    """

    centres: DataFrame

    @classmethod
    def fit(cls, videos: DataFrame) -> CategoryClassifier | None:
        """Fit on videos with valid embeddings. Return None if no video has a category."""
        # Weighting by the inverse norm normalizes each vector to unit length.
        weight = coalesce(try_divide(lit(1), norm("embedding")), lit(1))
        labelled = filter_categorised_videos(videos).select(
            "category", "embedding", weight.alias("weight")
        )
        centroid = mean_vector("embedding", defaults.DIMENSION, "weight").alias(
            "embedding"
        )
        centroids = materialize(labelled.groupBy("category").agg(centroid))
        return None if centroids.isEmpty() else cls(centroids)

    def save(self, commit: Commit) -> None:
        """Save the centroids."""
        commit.replace(_TABLE, self.centres)

    @classmethod
    def load(cls, snapshot: Snapshot) -> CategoryClassifier:
        """Load the classifier from a snapshot."""
        return cls(snapshot.read(_TABLE))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``confidence`` to rows with a valid embedding.

        Confidence is the cosine similarity to the predicted centroid, clamped to [0, 1].
        """
        index = ExactIndex(self.centres.withColumnRenamed("category", "item"), COSINE)
        queries = df.select(struct("*").alias("row"), "embedding", lit(1).alias("k"))
        return find_nearest_videos(queries, index).select(
            "row.*",
            col("video_id").alias("predicted_category"),
            least(greatest("cosine", lit(0.0)), lit(1.0)).alias("confidence"),
        )
