"""Validation of embeddings for search and of video submissions for catalog ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, format_string, lit, when

from reelrank import defaults
from reelrank.functions.fields import normalize_category, video_text
from reelrank.functions.vectors import is_nonzero, is_finite, is_valid_vector
from reelrank.operators.encoders import PRECOMPUTED, Encoder
from reelrank.operators.lookup import filter_by_keys
from reelrank.operators.skew import salted_join
from reelrank.sources.scratch import materialize


def filter_valid_embeddings(
    df: DataFrame, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Keep rows whose ``embedding`` has exactly ``dimension`` finite values."""
    return df.filter(is_valid_vector("embedding", dimension))


def filter_nonzero_embeddings(
    df: DataFrame, dimension: int = defaults.DIMENSION
) -> DataFrame:
    """Keep rows with a valid, non-zero ``embedding``, for which cosine similarity is defined."""
    return filter_valid_embeddings(df, dimension).filter(is_nonzero("embedding"))


def filter_categorised_videos(videos: DataFrame) -> DataFrame:
    """Normalize ``category`` and keep the videos that have one."""
    return videos.withColumn("category", normalize_category("category")).filter(
        col("category") != ""
    )


def infer_dimension(videos: DataFrame) -> int | None:
    """Return the most common length of non-empty embeddings, preferring the smallest on ties."""
    length_counts = videos.groupBy(array_size("embedding").alias("length")).count()
    most_common = (
        length_counts.filter(col("length") > 0).orderBy(desc("count"), "length").first()
    )
    return most_common["length"] if most_common else None


def resolve_dimension(videos: DataFrame, dimension: int | None) -> int:
    """Return ``dimension`` if set, otherwise the inferred dimension or the default."""
    return dimension or infer_dimension(videos) or defaults.DIMENSION


def vector_status(dimension: int | None) -> Column:
    """Return ``ok`` or the reason a row's embedding is invalid for search."""
    length = array_size("embedding")
    return (
        when(length.isNull() | (length == 0), "missing")
        .when(length != lit(dimension), "wrong_length")
        .when(~is_finite("embedding"), "not_finite")
        .otherwise("ok")
    )


def validate_submissions(
    submissions: DataFrame, videos: DataFrame, encoder: Encoder = PRECOMPUTED
) -> DataFrame:
    """Add ``embedding``, ``status`` and ``message`` to submissions, as if run in ``seq`` order.

    For each new ID, the first submission with a valid vector is ``added``. Earlier ones are
    ``failed`` and do not reserve the ID; later ones are ``duplicate``. Submissions whose ID is
    already in ``videos`` are also ``duplicate``, and their text is never sent to the encoder.
    """
    existing_ids = filter_by_keys(videos.select("video_id"), submissions, "video_id")
    flagged_ids = existing_ids.withColumn("stored", lit(1))
    is_new = col("stored").isNull()
    encoded = materialize(
        salted_join(submissions, flagged_ids, "video_id", "left").withColumn(
            "embedding", encoder.encode(when(is_new, video_text()))
        )
    )
    first_valid_seqs = (
        encoded.filter(is_new & is_valid_vector("embedding", encoder.dimension))
        .groupBy("video_id")
        .agg(F.min("seq").alias("winner"))
    )
    is_duplicate = ~is_new | (col("seq") > col("winner"))
    is_added = col("seq") == col("winner")
    status = when(is_duplicate, "duplicate").when(is_added, "added").otherwise("failed")
    message = when(
        is_duplicate, format_string(defaults.DUPLICATE_MESSAGE, "video_id")
    ).when(is_added, format_string(defaults.ADDED_MESSAGE, "video_id"))
    joined = salted_join(encoded, first_valid_seqs, "video_id", "left")
    return joined.withColumns({"status": status, "message": message}).drop(
        "stored", "winner"
    )


def select_accepted_videos(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``added`` submissions as catalog rows, with ``seq`` renamed to ``added_seq``."""
    return validated.filter(col("status") == "added").select(
        "video_id",
        "title",
        "category",
        "embedding",
        col("seq").alias("added_seq"),
        *extra_columns,
    )
