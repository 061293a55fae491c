"""Format recommendation lists as API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    to_json,
)

# The fields of one recommended video in a reply.
REPLY_FIELDS = ("video_id", "title", "category", "l2_sq", "final_score")


def build_replies(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return one row per request with its ``videos`` in rank order, or an empty array if none.

    The array size is bounded by the number of videos requested.
    """
    ranked_video = struct("rank", struct(*REPLY_FIELDS).alias("video"))
    video_lists = recommendations.groupBy("query_id").agg(
        sort_array(collect_list(ranked_video))["video"].alias("videos")
    )
    replies = requests.select("query_id").join(video_lists, "query_id", "left")
    return replies.withColumn("videos", coalesce("videos", array()))


def serialise_replies(replies: DataFrame) -> DataFrame:
    """Replace ``videos`` with ``video_ids`` and ``reply``, a JSON array that keeps null fields."""
    reply = to_json("videos", {"ignoreNullFields": "false"})
    serialised = replies.withColumns(
        {"video_ids": col("videos.video_id"), "reply": reply}
    )
    return serialised.drop("videos")
