"""Deterministic demo tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

# Demo data parameters: name formats, and watch counts for videos inside and outside a user's
# preferred category.
NUM_CATEGORIES = 3
CATEGORY_NAME_FORMAT = "Category_%d"
VIDEO_TITLE_FORMAT = "Video_%d"
PREFERRED_WATCH_COUNT = 3
NON_PREFERRED_WATCH_COUNT = 1


def _category_name(id_col: str) -> Column:
    return format_string(CATEGORY_NAME_FORMAT, col(id_col) % NUM_CATEGORIES + 1)


def generate_demo_users(spark: SparkSession, num_users: int) -> DataFrame:
    """Generate users 1 to ``num_users``, assigning preferred categories round-robin."""
    user_ids = spark.range(1, num_users + 1).toDF("user_id")
    return user_ids.withColumn("preferred_category", _category_name("user_id"))


def generate_demo_videos(spark: SparkSession, num_videos: int) -> DataFrame:
    """Generate videos 1 to ``num_videos``, assigning categories round-robin."""
    video_ids = spark.range(1, num_videos + 1).toDF("video_id")
    title = format_string(VIDEO_TITLE_FORMAT, "video_id")
    return video_ids.withColumns(
        {"title": title, "category": _category_name("video_id")}
    )


def generate_demo_interactions(
    spark: SparkSession, num_users: int, num_videos: int
) -> DataFrame:
    """Generate one interaction per user-video pair, derived from the row number."""
    ids = spark.range(num_users * num_videos).selectExpr(
        f"id div {num_videos} + 1 AS user_id", f"id % {num_videos} + 1 AS video_id"
    )
    is_preferred = col("user_id") % NUM_CATEGORIES == col("video_id") % NUM_CATEGORIES
    watch_count = when(is_preferred, PREFERRED_WATCH_COUNT).otherwise(
        NON_PREFERRED_WATCH_COUNT
    )
    return ids.withColumn("watch_count", watch_count.cast("bigint"))
