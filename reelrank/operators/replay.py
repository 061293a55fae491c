"""Replay requests in batch, producing exactly the responses a live service would have returned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from reelrank.operators import ranking, validation
from reelrank.operators.admission import select_accepted_videos, validate_submissions
from reelrank.operators.encoders import (
    PRECOMPUTED,
    Encoder,
    encode_requests_once,
    encode_videos,
)
from reelrank.operators.ordering import add_row_numbers
from reelrank.operators.popularity import (
    build_interaction_receipts,
    join_popularity_as_of,
)
from reelrank.operators.replies import build_replies, serialise_replies
from reelrank.operators.skew import materialize_if_large, salted_join, spread
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import Metric
from reelrank.sources.scratch import materialize


def recommend_as_of_arrival(
    requests: DataFrame,
    videos: DataFrame,
    totals: DataFrame,
    new_videos: DataFrame,
    events: DataFrame,
    encoder: Encoder = PRECOMPUTED,
) -> DataFrame:
    """Compute point-in-time recommendations, using only data that arrived before each request.

    ``videos`` and ``totals`` are the initial state. A request also sees the ``new_videos`` whose
    ``added_seq`` and the ``events`` whose ``seq`` is below its ``query_id``. All embeddings must
    already have been produced by ``encoder``.
    """
    metric = Metric("l2", encoder.tie_decimals)
    queries = ranking.build_pool_queries(
        ranking.select_valid_requests(requests, encoder.dimension)
    )
    new_items = new_videos.select(
        col("video_id").alias("item"), "embedding", col("added_seq").alias("since")
    )
    # Search separately so that repeated requests still share a search of the large initial catalog.
    pools = ranking.merge_pools(
        ranking.retrieve_pools(
            queries, ExactIndex.of_videos(videos, metric, encoder.dimension)
        ),
        ranking.retrieve_pools(
            queries.withColumn("as_of", col("query_id")),
            ExactIndex(new_items, metric, encoder.dimension),
        ),
        encoder.tie_decimals,
    )
    candidates = join_popularity_as_of(materialize_if_large(pools), totals, events)
    blend = ranking.Blend(decimals=encoder.tie_decimals)
    return ranking.rerank_pools(candidates, blend).filter(ranking.is_in_top_k())


def _json_reply(**fields: Column) -> Column:
    """Serialise the non-null fields as a JSON object."""
    aliased_fields = (value.alias(name) for name, value in fields.items())
    return to_json(struct(*aliased_fields)).alias("reply")


def reply_to_calls(
    calls: DataFrame, videos: DataFrame, totals: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return the ``accepted`` flag and ``reply`` for deduplicated raw calls to any endpoint."""
    routed = materialize(
        validation.route_calls(calls).withColumn("service", lit(0)).drop("body")
    )
    timeline = materialize(
        add_row_numbers(routed, ["service"], ["received_at", "call_id"], "seq")
    )
    is_accepted = col("reason").isNull()

    def select_accepted_calls(endpoint: validation.Endpoint) -> DataFrame:
        endpoint_calls = timeline.filter(
            is_accepted & (col("endpoint") == endpoint.path)
        )
        return endpoint_calls.select("seq", *endpoint.names)

    totals = materialize(totals)
    videos = materialize(encode_videos(spread(videos), encoder))
    events = select_accepted_calls(validation.LOG_INTERACTION)
    submissions = materialize(
        validate_submissions(
            select_accepted_calls(validation.ADD_VIDEO), videos, encoder
        )
    )
    requests = select_accepted_calls(validation.RECOMMEND).withColumnRenamed(
        "seq", "query_id"
    )
    recommendations = recommend_as_of_arrival(
        encode_requests_once(requests, encoder),
        videos,
        totals,
        select_accepted_videos(submissions),
        events,
        encoder,
    )
    catalog = select_accepted_videos(submissions).unionByName(
        videos, allowMissingColumns=True
    )
    video_lists = build_replies(
        requests,
        salted_join(materialize_if_large(recommendations), catalog, "video_id"),
    )

    message = col("message")
    is_added = col("status") == "added"
    error_message = when(~is_added, coalesce(message, lit("unusable_embedding")))
    receipt = _json_reply(message=message, current_popularity=col("current_popularity"))
    replies = (
        submissions.select(
            "seq", _json_reply(message=when(is_added, message), error=error_message)
        )
        .union(build_interaction_receipts(events, totals).select("seq", receipt))
        .union(serialise_replies(video_lists).select("query_id", "reply"))
        .union(
            timeline.filter(~is_accepted).select(
                "seq", _json_reply(error=col("reason"))
            )
        )
    )
    calls_with_replies = timeline.join(replies, "seq")
    return calls_with_replies.select(
        "call_id", "endpoint", is_accepted.alias("accepted"), "reply"
    )
