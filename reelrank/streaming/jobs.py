"""Jobs that replay recorded calls through the streaming queries, for backfills or testing.

Calls are delivered to an inbox in ``batches`` ordered by sequence number. The queries stop after
each delivery and resume from their checkpoints, so a job can be rerun at any point. A rerun
delivers every new call, even if its sequence number is lower than those of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reelrank.operators.encoders import PRECOMPUTED, TOKEN_HASH, Encoder
from reelrank.operators.popularity import format_receipts
from reelrank.sources.inputs import read_input
from reelrank.sources.schemas import INPUT_TABLES
from reelrank.sources.store import Store
from reelrank.state import catalog, charts, startup, watch_log
from reelrank.state.answers import RECOMMENDATIONS
from reelrank.state.calls import read_outcomes
from reelrank.state.feeds import DEFAULT_NUM_BATCHES, compute_batch_ranges
from reelrank.streaming import writers
from reelrank.streaming.inbox import Inbox

_SEQUENCE_COLUMNS = {
    "watch_events": "seq",
    "video_submissions": "seq",
    "requests": "query_id",
    "api_calls": "call_id",
}


class _ReplaySource:
    """The calls in an input table that are not yet delivered to the store's ``feed`` inbox."""

    def __init__(
        self, store: Store, data_dir: str, table: str, feed: str | None = None
    ) -> None:
        self._number = _SEQUENCE_COLUMNS[table]
        inbox_dir = f"{store.root}/inboxes/{feed or table}"
        self.inbox = Inbox(store.spark, inbox_dir, INPUT_TABLES[table])
        calls = read_input(store.spark, data_dir, table)
        self._pending = self.inbox.undelivered(calls, self._number)
        self.arrivals = self._pending.select(self._number)

    def deliver(self, min_seq: int, max_seq: int) -> None:
        self.inbox.deliver(
            self._pending.filter(col(self._number).between(min_seq, max_seq))
        )


def _replay_table(
    store: Store,
    data_dir: str,
    table: str,
    writer_factory: Callable[[DataFrame, Store], DataStreamWriter],
    batches: int,
    feed: str | None = None,
) -> None:
    source = _ReplaySource(store, data_dir, table, feed)
    writer = writer_factory(source.inbox.read_stream(), store).trigger(
        availableNow=True
    )
    if not source.inbox.is_empty():
        writer.start().awaitTermination()
    for min_seq, max_seq in compute_batch_ranges([source.arrivals], batches):
        source.deliver(min_seq, max_seq)
        writer.start().awaitTermination()


def stream_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the events into the stored log and totals, and return every video's final total."""
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, watch_log.WATCH_LOG)
    _replay_table(store, data_dir, "watch_events", writers.popularity_writer, batches)
    return store.read(watch_log.TOTALS).select(
        "video_id", col("total").alias("popularity_score")
    )


def stream_interaction_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the events, and return each with its video's popularity as of that event."""
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, watch_log.WATCH_LOG)
    _replay_table(store, data_dir, "watch_events", writers.popularity_writer, batches)
    events = read_input(spark, data_dir, "watch_events")
    return format_receipts(watch_log.EVENTS.receipts_of(store.snapshot(), events)).drop(
        "message"
    )


def stream_category_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the events, and return the final top ``k`` videos by popularity per category."""
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, catalog.VIDEOS, watch_log.WATCH_LOG)
    _replay_table(
        store, data_dir, "watch_events", partial(writers.leader_writer, k=k), batches
    )
    return store.read(charts.CATEGORY_LEADERS)


def stream_daily_trending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the events, and return the final top ``k`` videos by watch count per UTC day."""
    store = Store(spark, output_dir)
    writer_factory = partial(writers.trending_writer, k=k)
    _replay_table(
        store, data_dir, "watch_events", writer_factory, batches, feed="trending_events"
    )
    return store.read(charts.DAILY_TRENDING)


def stream_add_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: Encoder = TOKEN_HASH,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the submissions into the stored catalog, and return the accepted videos."""
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, catalog.VIDEOS, encoder=encoder)
    writer_factory = partial(writers.video_writer, encoder=encoder)
    _replay_table(store, data_dir, "video_submissions", writer_factory, batches)
    added_videos = catalog.read_added_videos(store.snapshot())
    return added_videos.select("video_id", "seq", "title", "category", "embedding")


def stream_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply all submissions and events, then stream the requests and return the recommendations.

    A request already seen in an earlier batch is scored only against the videos added since.
    """
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(store, data_dir, catalog.VIDEOS, watch_log.WATCH_LOG)
    startup.catch_up(store, data_dir, PRECOMPUTED, batches=1)
    _replay_table(
        store,
        data_dir,
        "requests",
        partial(writers.answer_writer, encoder=PRECOMPUTED),
        batches,
    )
    return store.read(RECOMMENDATIONS).drop("state_version")


def stream_ingest_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the raw calls into typed tables and quarantine, and return each call's outcome."""
    store = Store(spark, output_dir)
    _replay_table(store, data_dir, "api_calls", writers.call_writer, batches)
    return read_outcomes(store.snapshot())


def stream_live_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: Encoder = PRECOMPUTED,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run the event, video and request streams concurrently, and return the recommendations.

    All three share one store. Each batch's requests are delivered after its events and videos are
    committed, so a response reflects at least every call that arrived before it. Its
    ``state_version`` is the store version it was computed from.
    """
    store = Store(spark, output_dir)
    startup.ensure_tables_loaded(
        store, data_dir, catalog.VIDEOS, watch_log.WATCH_LOG, encoder=encoder
    )
    tables = ("watch_events", "video_submissions", "requests")
    sources = [_ReplaySource(store, data_dir, table) for table in tables]
    events, submissions, requests = sources
    streams = [source.inbox.read_stream() for source in sources]
    run_service = partial(
        writers.live_service, *streams, store, encoder, "50 milliseconds"
    )

    if not all(source.inbox.is_empty() for source in sources):
        with run_service() as service:
            service.catch_up()
    for batch_range in compute_batch_ranges(
        [source.arrivals for source in sources], batches
    ):
        with run_service() as service:
            events.deliver(*batch_range)
            submissions.deliver(*batch_range)
            service.catch_up()
            requests.deliver(*batch_range)
            service.catch_up()
    return store.read(RECOMMENDATIONS)
