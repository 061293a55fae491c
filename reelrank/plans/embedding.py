"""Jobs that compute text embeddings for videos and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.functions.fields import video_text
from reelrank.models.supplied import OFFLINE_MODEL, CustomModelEncoder
from reelrank.operators.encoders import (
    TOKEN_HASH,
    Encoder,
    encode_requests,
    encode_videos,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.store import Store
from reelrank.state.text_vectors import embed_with_cache


def embed_videos(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = TOKEN_HASH
) -> DataFrame:
    """Embed every video from its title and category, replacing any existing embedding."""
    videos = encode_videos(read_input(spark, data_dir, "videos"), encoder)
    return videos.select("video_id", video_text().alias("text"), "embedding")


def embed_queries(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = TOKEN_HASH
) -> DataFrame:
    """Embed the raw text of every request."""
    requests = encode_requests(read_input(spark, data_dir, "requests"), encoder)
    return requests.select("query_id", "embedding")


def embed_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: CustomModelEncoder = OFFLINE_MODEL,
    stages: int = 2,
    callers: int = 0,
) -> DataFrame:
    """Embed videos and requests with a custom model, tolerating failed calls and restarts.

    Each row has ``source``, ``id``, ``embedding`` and, if all retries failed, an ``error``.
    ``callers`` limits how many tasks call the model concurrently; 0 means one per core.
    """

    def read_texts(table: str, source: str, id_col: str, text: Column) -> DataFrame:
        columns = (
            lit(source).alias("source"),
            col(id_col).alias("id"),
            text.alias("text"),
        )
        return read_input(spark, data_dir, table).select(*columns)

    videos = read_texts("videos", "video", "video_id", video_text())
    requests = read_texts("requests", "request", "query_id", col("query_text"))
    store = Store(spark, output_dir)
    return embed_with_cache(store, videos.union(requests), model, stages, callers)
