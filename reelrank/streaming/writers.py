"""Streaming queries that apply each micro-batch to a store exactly once.

Each ``*_writer`` function returns a writer that is fully configured except for its trigger. The
checkpoint is kept in the store, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.functions.fields import event_watch_count, to_utc_datetime
from reelrank.operators.encoders import Encoder
from reelrank.operators.validation import ENDPOINTS, route_calls
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.store import Commit, Store
from reelrank.state import answers, catalog, charts
from reelrank.state.calls import split_calls
from reelrank.streaming.totals import StreamedTotals


@contextmanager
def _cache_in_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield a micro-batch as a cached table in ``spark``, whose config the stream's session lacks."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).cache()
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def create_store_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Commit, DataFrame], object],
    stateful: bool = False,
) -> DataStreamWriter:
    """Create a writer that commits ``apply_batch(commit, batch)`` atomically with the batch ID.

    After a restart, Spark may replay the last batch, which is skipped if its ID is already
    committed. A ``stateful`` stream's batch is still evaluated, exactly once, to save its state.
    """
    feed = f"stream of {name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().positions.get(feed, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint of the {feed} is older than the store")
        with scratch_scope():
            spark = store.spark
            batch_context = (
                nullcontext(materialize(batch, spark))
                if stateful
                else _cache_in_session(spark, batch)
            )
            if batch_id > last_batch_id:
                with batch_context as batch_df, store.commit() as commit:
                    apply_batch(commit, batch_df)
                    commit.positions[feed] = batch_id

    checkpoint_dir = f"{store.root}/_streams/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def popularity_writer(
    events: DataFrame,
    store: Store,
    then: Callable[[Commit, DataFrame], object] | None = None,
) -> DataStreamWriter:
    """Log events, store their receipts and add their sums to the stored totals.

    Late events are always counted, unless a job has already applied the same ``seq``. Receipts
    report running totals in ``seq`` order, provided the batches arrive in that order. The totals
    come from the streaming state. ``then`` is called with each batch's commit and updated totals.
    """
    totals = StreamedTotals(store)

    def record_batch(commit: Commit, batch: DataFrame) -> None:
        updated_totals = totals.record(commit, batch)
        if then:
            then(commit, materialize(updated_totals))

    writer = create_store_writer(
        totals.beside(events), store, "events", record_batch, stateful=True
    )
    return writer.outputMode("update")


def leader_writer(events: DataFrame, store: Store, k: int) -> DataStreamWriter:
    """Like :func:`popularity_writer`, but also maintain the top ``k`` videos per category."""
    # Other writers may have changed the totals since this query last ran.
    with store.commit() as commit:
        charts.rank_category_leaders(commit, k)
    return popularity_writer(events, store, partial(charts.update_leaders, k=k))


def trending_writer(events: DataFrame, store: Store, k: int) -> DataStreamWriter:
    """Maintain the top ``k`` videos by watch count per UTC day.

    No watermark is set, because an event must update its day no matter how late it arrives.
    """
    daily_totals = (
        events.filter(col("sent_at").isNotNull())
        .groupBy(to_date(to_utc_datetime("sent_at")).alias("day"), "video_id")
        .agg(F.sum(event_watch_count()).alias("watches"), count("*").alias("events"))
    )
    update = partial(charts.update_trending, k=k)
    return create_store_writer(
        daily_totals, store, "day_totals", update, stateful=True
    ).outputMode("update")


def video_writer(
    submissions: DataFrame, store: Store, encoder: Encoder
) -> DataStreamWriter:
    """Validate, embed and store submitted videos. The first batch to submit an ID wins."""

    def ingest_batch(commit: Commit, batch: DataFrame) -> None:
        catalog.admit_videos(commit, catalog.SUBMISSIONS.claim(commit, batch), encoder)

    return create_store_writer(submissions, store, "submissions", ingest_batch)


def answer_writer(
    requests: DataFrame, store: Store, encoder: Encoder
) -> DataStreamWriter:
    """Serve each batch of requests from the store's snapshot at the start of that batch."""
    serve_batch = partial(answers.record_answers, encoder=encoder)
    return create_store_writer(requests, store, "requests", serve_batch)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["call_id"].to_numpy(), return_index=True)[1])


def call_writer(calls: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate raw calls without a watermark, and route each to its table or to quarantine."""

    def route_batch(commit: Commit, batch: DataFrame) -> None:
        commit.append_all(split_calls(materialize(route_calls(batch)), ENDPOINTS))

    # Streaming deduplication shuffles every row, so deduplicate map-side first to limit hot-key skew.
    calls = calls.select("call_id", "endpoint", "body")
    deduplicated = calls.mapInArrow(
        _deduplicate_within_batches, calls.schema
    ).dropDuplicates(["call_id"])
    return create_store_writer(deduplicated, store, "calls", route_batch, stateful=True)


class LiveService(NamedTuple):
    """Handles to the service's three running streaming queries."""

    events: StreamingQuery
    submissions: StreamingQuery
    requests: StreamingQuery

    def catch_up(self) -> None:
        """Block until all available input is committed. Raises if a query has failed."""
        # Wait twice: the first wait can return on a source poll that began before the latest data arrived.
        for query in (*self, *self):
            query.processAllAvailable()


@contextmanager
def live_service(
    events: DataFrame,
    submissions: DataFrame,
    requests: DataFrame,
    store: Store,
    encoder: Encoder,
    interval: str = "10 seconds",
) -> Iterator[LiveService]:
    """Run all three streams concurrently on one store for the duration of the ``with`` block."""
    with ExitStack() as stack:
        queries = []
        for writer in (
            popularity_writer(events, store),
            video_writer(submissions, store, encoder),
            answer_writer(requests, store, encoder),
        ):
            queries.append(writer.trigger(processingTime=interval).start())
            stack.callback(queries[-1].stop)
        yield LiveService(*queries)
