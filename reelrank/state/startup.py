"""Initialize a store from the input tables before it applies API calls or serves requests."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from reelrank.concurrency import run_concurrently
from reelrank.operators.encoders import PRECOMPUTED, Encoder
from reelrank.sources.inputs import read_input, read_log
from reelrank.sources.store import Commit, Store, Table
from reelrank.state import catalog, watch_log
from reelrank.state.catalog import SUBMISSIONS, VIDEOS
from reelrank.state.feeds import apply_in_batches
from reelrank.state.watch_log import EVENTS, WATCH_LOG


def require_no_applied_calls(store: Store) -> None:
    """Raise if the store has applied calls, since saved files may or may not include them."""
    if applied_feeds := [
        feed.name for feed in (SUBMISSIONS, EVENTS) if store.has(feed.receipts)
    ]:
        raise ValueError(
            f"{store.root} holds live state from {applied_feeds}; restart in a new folder"
        )


def _load_input_tables(
    store: Store,
    data_dir: str,
    tables: Collection[Table],
    encoder: Encoder,
    same_log: bool = False,
) -> None:
    spark, tasks = store.spark, []
    with store.commit() as commit:
        if VIDEOS in tables:
            videos = read_input(spark, data_dir, "videos")
            videos = catalog.with_submitted_videos(commit.base, videos)
            tasks.append(partial(catalog.import_videos, commit, videos, encoder))
        if WATCH_LOG in tables:
            log = read_log(spark, data_dir).unionByName(
                watch_log.read_applied_events(commit.base)
            )
            if not same_log:
                tasks.append(partial(commit.replace, WATCH_LOG, log))
            tasks.append(partial(watch_log.recount, commit, log))
        run_concurrently(spark, *tasks)


def rebuild_catalog(
    store: Store, data_dir: str, encoder: Encoder, same_log: bool = False
) -> None:
    """Rebuild the catalog, the watch log and its totals from the inputs in a single commit.

    Previously applied calls are replayed from their receipts on top of the inputs, so the inputs
    must not already contain those events. Submitted videos are re-embedded along with the rest.

    Set ``same_log`` if the input log is unchanged since the last build. The stored log then already
    contains its rows and every event, so the totals are recomputed without rewriting the log.
    """
    _load_input_tables(store, data_dir, [VIDEOS, WATCH_LOG], encoder, same_log)


def open_catalog(
    store: Store, data_dir: str, *tables: Table, encoder: Encoder, anew: bool
) -> None:
    """Prepare ``tables`` for a search: load the missing ones, or rebuild them all if ``anew``."""
    if anew:
        _load_input_tables(store, data_dir, tables, encoder)
    else:
        ensure_tables_loaded(store, data_dir, *tables, encoder=encoder)


def ensure_tables_loaded(
    store: Store, data_dir: str, *tables: Table, encoder: Encoder = PRECOMPUTED
) -> None:
    """Load the requested tables (``VIDEOS``, or ``WATCH_LOG`` with its totals) if missing."""
    if missing := [table for table in tables if not store.has(table)]:
        _load_input_tables(store, data_dir, missing, encoder)


def apply_events(store: Store, data_dir: str, batches: int) -> DataFrame:
    """Ensure the store contains the input log and all input events, and return those events."""
    ensure_tables_loaded(store, data_dir, WATCH_LOG)
    events = read_input(store.spark, data_dir, EVENTS.name)
    apply_in_batches(store, {EVENTS: events}, watch_log.record_events, batches)
    return events


def apply_calls(
    store: Store,
    submissions: DataFrame,
    events: DataFrame,
    encoder: Encoder,
    batches: int,
) -> None:
    """Apply new submissions and events, committing both feeds together in each batch."""

    def apply_batch(commit: Commit, submissions: DataFrame, events: DataFrame) -> None:
        run_concurrently(
            store.spark,
            partial(catalog.admit_videos, commit, submissions, encoder),
            partial(watch_log.record_events, commit, events),
        )

    apply_in_batches(
        store, {SUBMISSIONS: submissions, EVENTS: events}, apply_batch, batches
    )


def catch_up(store: Store, data_dir: str, encoder: Encoder, batches: int) -> None:
    """Apply the submissions and events from the input tables."""
    calls = (
        read_input(store.spark, data_dir, feed.name) for feed in (SUBMISSIONS, EVENTS)
    )
    apply_calls(store, *calls, encoder, batches)
