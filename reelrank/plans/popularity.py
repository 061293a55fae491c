"""Jobs that compute popularity from the watch log and ingest new events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from reelrank.functions.fields import normalize_category, total_watch_count
from reelrank.operators import popularity
from reelrank.operators.extracts import Periods
from reelrank.operators.graphs import compute_video_pagerank
from reelrank.operators.history import real_views
from reelrank.operators.skew import prefilter_by_keys
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.store import Store
from reelrank.state import startup, viewer_sketches, watch_log
from reelrank.state.feeds import DEFAULT_NUM_BATCHES, apply_extracts


def video_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean watch count of each video in the watch log."""
    return (
        read_log(spark, data_dir)
        .filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            total_watch_count().alias("popularity_score"),
            count("*").alias("log_rows"),
            avg("watch_count").alias("mean_watch_count"),
        )
    )


def catalog_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a popularity score to every catalog video, using the default for unwatched videos."""
    videos = read_input(spark, data_dir, "videos").drop("embedding")
    return popularity.with_popularity(
        videos, popularity.compute_watch_totals(read_log(spark, data_dir))
    )


def touched_video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch log rows of videos that have new events, for recounts or audits."""
    events = read_input(spark, data_dir, "watch_events")
    return popularity.filter_by_video_ids(read_log(spark, data_dir), events)


def append_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append new events to the stored watch log in batches and return the full log."""
    store = Store(spark, output_dir)
    startup.apply_events(store, data_dir, batches)
    return store.read(watch_log.WATCH_LOG)


def apply_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Log the new events, update their videos' popularity and return a receipt for each event.

    A stored catalog gets its popularity from the watch totals, so its embeddings are not read.
    """
    store = Store(spark, output_dir)
    events = startup.apply_events(store, data_dir, batches)
    return popularity.format_receipts(
        watch_log.EVENTS.receipts_of(store.snapshot(), events)
    )


def backfill_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 7,
    overlap_days: int = 3,
) -> DataFrame:
    """Backfill events from overlapping event-time extracts, counting each event exactly once.

    Client timestamps do not follow arrival order, so an extract contains new, late and duplicate
    events. Returns each event's ``period_start`` and its receipt, whose popularity accumulates in
    order of period and then ``seq``. Events without a timestamp are processed last.
    """
    periods = Periods(days, overlap_days)
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, watch_log.WATCH_LOG)
    events = read_input(spark, data_dir, "watch_events")
    apply_extracts(
        store, watch_log.EVENTS, periods.extracts(events), watch_log.record_events
    )
    receipts = popularity.format_receipts(
        watch_log.EVENTS.receipts_of(store.snapshot(), events)
    )
    event_periods = events.select("seq", periods.first_day().alias("period_start"))
    return event_periods.join(receipts.drop("message"), "seq")


def upsert_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored totals of videos that have new events and return the old and new totals."""
    store = Store(spark, output_dir)
    events = startup.apply_events(store, data_dir, batches=1)
    changes = watch_log.compute_total_changes(store.snapshot(), events)
    videos = prefilter_by_keys(
        read_input(spark, data_dir, "videos"), events, "video_id"
    )
    catalog_ids = videos.select("video_id", lit(True).alias("in_catalog"))
    return changes.join(catalog_ids, "video_id", "left").fillna({"in_catalog": False})


def approx_unique_viewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new events into the stored sketches and estimate each video's distinct viewers."""
    store = Store(spark, output_dir)
    if not store.has(viewer_sketches.VIEWER_SKETCHES):
        with store.commit() as commit:
            viewer_sketches.add_viewers(commit, read_log(spark, data_dir))
    with store.commit() as commit:
        viewer_sketches.add_viewers(commit, read_input(spark, data_dir, "watch_events"))
    return viewer_sketches.estimate_viewers(store.snapshot())


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of popularity in each category."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "popularity_score", list(probabilities.values()), accuracy=2000
    )
    return (
        catalog_popularity(spark, data_dir)
        .groupBy(normalize_category("category").alias("category"))
        .agg(
            count("*").alias("video_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def watch_graph_rank(
    spark: SparkSession, data_dir: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score videos by PageRank on the user-video graph; repeat views cannot inflate the score."""
    return compute_video_pagerank(real_views(read_log(spark, data_dir)), steps, damping)
