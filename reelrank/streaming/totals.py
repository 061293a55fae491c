"""Per-video totals kept in Spark's state store, so micro-batches never read the totals table.

The streaming aggregation has two inputs: events and corrections. The first correction seeds the
state with the totals of the stored log. Later ones propagate changes that other jobs made to the
store, or retract events that turn out to have been applied already.

A correction is committed to the store's backlog atomically with the change that caused it, and
stays there until the stream has processed it. The streaming state plus the backlog therefore always
equals the stored totals, no matter when the query stops. The backlog is empty while the stream is
the only writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.functions.fields import event_watch_count
from reelrank.operators.popularity import to_log_rows
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Commit, Snapshot, Store
from reelrank.state import watch_log
from reelrank.state.watch_log import (
    EVENTS,
    STREAM_BACKLOG,
    SUMS_SCHEMA,
    TOTALS,
    add_up,
    negate_sums,
)
from reelrank.streaming.inbox import Inbox

_EVENT_COLUMNS = ("seq", "user_id", "video_id", "watch_count")


def _events_to_sums(events: DataFrame) -> DataFrame:
    row_count = lit(1).cast("long").alias("log_rows")
    return events.select("video_id", event_watch_count().alias("total"), row_count)


class StreamedTotals:
    """Running totals maintained by the event stream of ``store``, seeded on first use."""

    def __init__(self, store: Store) -> None:
        inbox_dir = f"{store.root}/inboxes/total_corrections"
        # Each delivery is named, and its rows tagged, with the ID of its last backlog batch.
        self._corrections = Inbox(
            store.spark, inbox_dir, f"{SUMS_SCHEMA}, delivery BIGINT"
        )
        if not store.has(STREAM_BACKLOG):
            with store.commit() as commit:
                commit.append(STREAM_BACKLOG, commit.read(TOTALS))
        self._forward_backlog(store.snapshot())

    def beside(self, events: DataFrame) -> DataFrame:
        """Union the events with the updated sums of the changed videos, for update output mode."""
        deltas = self._corrections.read_stream().unionByName(
            _events_to_sums(events), True
        )
        sums = deltas.groupBy("video_id").agg(
            F.sum("total").alias("total"),
            F.sum("log_rows").alias("log_rows"),
            F.max("delivery").alias("delivery"),
        )
        return sums.unionByName(
            events.select(*_EVENT_COLUMNS), allowMissingColumns=True
        )

    def record(self, commit: Commit, batch: DataFrame) -> DataFrame:
        """Store the new events in a micro-batch from :meth:`beside`; return their videos' totals."""
        is_event = col("log_rows").isNull()
        events = batch.filter(is_event).select(*_EVENT_COLUMNS)
        sums = batch.filter(~is_event)
        if backlog := commit.base.batches(STREAM_BACKLOG):
            self._forward_backlog(commit.base)
            (last_received,) = sums.agg(F.max("delivery")).first()
            if last_received in backlog:
                commit.start_at(STREAM_BACKLOG, last_received + 1)

        # These sums are complete only for the videos in this batch; no others are looked up.
        partial_sums = TOTALS.conform(sums), commit.read(STREAM_BACKLOG)
        prior_totals = add_up(*partial_sums, negate_sums(_events_to_sums(events)))
        new_events = EVENTS.claim(commit, events)
        _, new_sums = watch_log.append_events(commit, new_events, prior_totals)
        if new_events is not events and new_events.count() < events.count():
            batch_sums = watch_log.sum_by_video(to_log_rows(events))
            commit.append(STREAM_BACKLOG, add_up(new_sums, negate_sums(batch_sums)))
        return add_up(prior_totals.join(new_sums, "video_id", "left_semi"), new_sums)

    def _forward_backlog(self, snapshot: Snapshot) -> None:
        """Deliver the committed backlog batches that have not yet been sent to the stream."""
        backlog = snapshot.batches(STREAM_BACKLOG)
        last_sent = (
            max(map(int, self._corrections.deliveries()), default=-1) if backlog else -1
        )
        if unsent := range(max(backlog.start, last_sent + 1), backlog.stop):
            # A sentinel row with a null video_id ensures that even an empty delivery is detected.
            sentinel = create_small_table(snapshot.spark, [(None, 0, 0)], SUMS_SCHEMA)
            corrections = snapshot.read_batches(STREAM_BACKLOG, unsent).union(sentinel)
            self._corrections.deliver(
                corrections.withColumn("delivery", lit(unsent[-1]).cast("long")),
                name=str(unsent[-1]),
            )
