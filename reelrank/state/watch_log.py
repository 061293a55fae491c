"""The stored watch log, and the per-video totals and event receipts kept in sync with it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from reelrank.concurrency import run_concurrently
from reelrank.functions.fields import total_watch_count
from reelrank.operators import popularity
from reelrank.operators.skew import materialize_if_large
from reelrank.sources import schemas
from reelrank.sources.store import Commit, Snapshot, Table
from reelrank.state.aggregates import Aggregate, SortedTable
from reelrank.state.feeds import Feed

# Watch count and log row count per video. Both are additive across batches.
SUMS_SCHEMA = "video_id BIGINT, total BIGINT, log_rows BIGINT"


def sum_by_video(log: DataFrame) -> DataFrame:
    """Aggregate watch counts and row counts per video, ignoring null video IDs."""
    grouped = log.filter(col("video_id").isNotNull()).groupBy("video_id")
    return grouped.agg(total_watch_count().alias("total"), count("*").alias("log_rows"))


def negate_sums(sums: DataFrame) -> DataFrame:
    """Negate ``sums`` so that adding the result retracts them."""
    return sums.withColumns({"total": -col("total"), "log_rows": -col("log_rows")})


def add_up(*sums: DataFrame) -> DataFrame:
    """Merge partial sums into one row per video, dropping videos whose sums net to zero."""
    merged = reduce(DataFrame.unionByName, sums).groupBy("video_id")
    merged = merged.agg(
        F.sum("total").alias("total"), F.sum("log_rows").alias("log_rows")
    )
    return merged.filter((col("total") != 0) | (col("log_rows") != 0))


WATCH_LOG = Table("watch_log", schemas.INTERACTIONS)
TOTALS = Aggregate("totals", SUMS_SCHEMA, key="video_id", combine=add_up)

# Deltas in the stored totals that are not yet in the streaming state. Created on the first stream run.
STREAM_BACKLOG = Table("stream_backlog", SUMS_SCHEMA)

# total_before is the video's stored total, if any, in the version that the event was applied to.
EVENT_RECEIPTS = SortedTable(
    "event_receipts",
    f"seq BIGINT, {schemas.INTERACTIONS}, current_popularity BIGINT, total_before BIGINT,"
    " version BIGINT",
    key="seq",
)
EVENTS = Feed("watch_events", EVENT_RECEIPTS)


def recount(commit: Commit, log: DataFrame) -> None:
    """Recompute the totals from ``log`` and overwrite the stored totals."""
    totals = TOTALS.replace(commit, sum_by_video(log))
    if STREAM_BACKLOG.name in commit.base.tables:
        commit.append(
            STREAM_BACKLOG, add_up(totals, negate_sums(commit.base.read(TOTALS)))
        )


def import_log(commit: Commit, log: DataFrame) -> None:
    """Overwrite the stored log and its totals, reading ``log`` only once."""
    recount(commit, commit.replace(WATCH_LOG, log))


def read_applied_events(snapshot: Snapshot) -> DataFrame:
    """Return the rows that applied events have appended to the stored log."""
    return WATCH_LOG.conform(snapshot.read(EVENT_RECEIPTS))


def append_events(
    commit: Commit, events: DataFrame, prior_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append ``events`` to the log and their sums to the totals; return their receipts and sums.

    ``prior_totals`` holds the affected videos' totals before these events. Writes are append-only.
    """
    log_rows = popularity.to_log_rows(events)
    receipts = popularity.compute_running_popularity(events, prior_totals)
    receipts = receipts.withColumn("version", lit(commit.base.version))
    receipts, sums, _ = run_concurrently(
        commit.spark,
        partial(EVENT_RECEIPTS.add, commit, receipts),
        partial(TOTALS.add, commit, sum_by_video(log_rows)),
        partial(commit.append, WATCH_LOG, log_rows),
    )
    return receipts, sums


def record_events(commit: Commit, events: DataFrame) -> DataFrame:
    """Log ``events`` and add them to the totals; store and return a receipt for each.

    Reads only the pages of the totals that contain the affected videos, and never scans the log.
    """
    prior_totals = materialize_if_large(TOTALS.read_for(commit.view(), events))
    receipts, sums = append_events(commit, events, prior_totals)
    if STREAM_BACKLOG.name in commit.base.tables:
        commit.append(STREAM_BACKLOG, sums)
    return popularity.format_receipts(receipts)


def compute_total_changes(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Return ``old_total`` (before the applied ``events``) and ``new_total`` per affected video."""
    receipts_by_video = EVENTS.receipts_of(snapshot, events).groupBy("video_id")
    old_totals = receipts_by_video.agg(
        min_by("total_before", "version").alias("old_total")
    )
    totals = TOTALS.read_for(snapshot, events)
    return old_totals.join(
        totals.select("video_id", col("total").alias("new_total")), "video_id"
    )
