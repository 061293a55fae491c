"""Video popularity: summed watch counts over the whole log, per event or as of a point in time.

A *totals* table has ``video_id`` and ``total``, with rows only for videos that have been watched.
The default for unwatched videos is applied when totals are joined and is never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, format_string, lit

from reelrank import defaults
from reelrank.functions.fields import event_watch_count, total_watch_count
from reelrank.operators.ordering import add_running_totals
from reelrank.operators.skew import (
    is_small,
    materialize_if_large,
    prefilter_by_keys,
    salted_join,
)
from reelrank.sources.scratch import materialize


def popularity_score(total: Column | str = "total") -> Column:
    """Return a video's total, or the default if it is null. Totals of 0 or less are preserved."""
    return coalesce(total, lit(defaults.DEFAULT_POPULARITY)).cast("bigint")


def to_log_rows(events: DataFrame) -> DataFrame:
    """Convert new events to the watch log schema."""
    return events.select(
        "user_id", "video_id", event_watch_count().alias("watch_count")
    )


def compute_watch_totals(log: DataFrame) -> DataFrame:
    """Sum watch counts for every video in the log, whether or not it is in the catalog."""
    valid_rows = log.filter(col("video_id").isNotNull())
    return valid_rows.groupBy("video_id").agg(total_watch_count().alias("total"))


def with_popularity(videos: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``logged_total`` and a recomputed ``popularity_score`` to each catalog row."""
    logged_totals = totals.select("video_id", col("total").alias("logged_total"))
    joined = videos.drop("logged_total").join(logged_totals, "video_id", "left")
    return joined.withColumn("popularity_score", popularity_score("logged_total"))


def look_up_popularity(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``popularity_score`` to a DataFrame that may be skewed on ``video_id``."""
    filtered_totals = prefilter_by_keys(
        totals.select("video_id", "total"), df, "video_id"
    )
    joined = salted_join(df, filtered_totals, "video_id", "left")
    return joined.withColumn("popularity_score", popularity_score()).drop("total")


def filter_by_video_ids(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``video_id`` occurs in ``keys_df``, preserving duplicates."""
    matched = salted_join(
        df, keys_df.select("video_id").distinct(), "video_id", "left_semi"
    )
    return matched.select(*df.columns)


def compute_running_popularity(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each event with its video's initial ``total_before`` and the total just after it."""
    watch_counts = events.select(
        "seq", "user_id", "video_id", event_watch_count().alias("watch_count")
    )
    # Sum before joining, otherwise hot key detection would execute the join an extra time.
    running_totals = add_running_totals(
        watch_counts, ["video_id"], ["seq"], {"added": col("watch_count")}
    )
    return salted_join(
        running_totals, totals.select("video_id", "total"), "video_id", "left"
    ).select(
        *watch_counts.columns,
        (coalesce("total", lit(0)) + col("added")).alias("current_popularity"),
        col("total").alias("total_before"),
    )


def format_receipts(running_popularity: DataFrame) -> DataFrame:
    """Format the output of :func:`compute_running_popularity` as receipts with a ``message``."""
    event_cols = ["user_id", "video_id", "watch_count"]
    message = format_string(defaults.LOGGED_MESSAGE, *event_cols).alias("message")
    return running_popularity.select("seq", *event_cols, "current_popularity", message)


def build_interaction_receipts(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Build a receipt for each event with its video's running total, starting from ``totals``."""
    return format_receipts(
        compute_running_popularity(
            events, prefilter_by_keys(totals, events, "video_id")
        )
    )


def join_popularity_as_of(
    candidates: DataFrame, totals: DataFrame, events: DataFrame
) -> DataFrame:
    """Add each candidate's ``popularity_score`` as of the time its request arrived.

    The as-of join unions each video's initial total, events and candidates into one timeline and
    takes a running sum, which avoids joining every event to all later requests.
    """
    candidates = materialize_if_large(candidates)
    initial_totals = totals.select("video_id", col("total").alias("change"))
    watch_deltas = events.select("video_id", "seq", event_watch_count().alias("change"))
    initial_totals, watch_deltas = (
        df if is_small(df) else materialize(filter_by_video_ids(df, candidates))
        for df in (initial_totals, watch_deltas)
    )
    timeline = (
        candidates.withColumn("seq", col("query_id"))
        .unionByName(initial_totals, allowMissingColumns=True)
        .unionByName(watch_deltas, allowMissingColumns=True)
    )
    # An initial total has a null seq and sorts first. A request has a null change, so it sorts
    # before an event with the same seq.
    order = [asc_nulls_first("seq"), asc_nulls_first("change")]
    running_totals = add_running_totals(
        timeline, ["video_id"], order, {"total": col("change")}
    )
    return running_totals.filter(col("change").isNull()).select(
        *candidates.columns, popularity_score().alias("popularity_score")
    )
