"""Single-request service API for notebooks and the command line.

Each call runs a Spark job over the stored state. For many calls, use the batch or streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row

from reelrank import defaults
from reelrank.operators.encoders import TOKEN_HASH, Encoder, encode_requests_once
from reelrank.sources import schemas
from reelrank.sources.exports import csv_folder, export_csv
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Commit, Store
from reelrank.state import catalog, watch_log
from reelrank.state.saved_catalog import SAVED_CATALOG, export_catalog

# Single-call sequence numbers start from the minimum int64 to avoid colliding with any table's.
_FEED, _FIRST_SEQ = "single calls", -(2**63)


class Recommender:
    """Serves a stored catalog, e.g. from ``build_catalog``, using the encoder it was built with."""

    def __init__(self, store: Store, encoder: Encoder = TOKEN_HASH) -> None:
        catalog.require_encoder(store.snapshot(), encoder)
        self.store, self.encoder = store, encoder

    def recommend(
        self, query_text: str, top_k: int = defaults.TOP_K, pool_size: int | None = None
    ) -> list[Row]:
        """Return the ``top_k`` videos for a query by similarity and popularity, best first."""
        if pool_size is not None and pool_size < top_k:
            raise ValueError(f"a pool of {pool_size} cannot fill a list of {top_k}")
        with scratch_scope():
            request = self._request(query_text, top_k)
            snapshot = self.store.snapshot()
            recommendations = catalog.recommend_for_requests(
                snapshot, request, self.encoder, pool_size
            )
            return recommendations.drop("query_id").orderBy("rank").take(top_k)

    def search(
        self, query_text: str, top_k: int = 3, metric: str = "cosine"
    ) -> list[Row]:
        """Return the ``top_k`` nearest videos by ``cosine`` or ``l2`` only, nearest first."""
        with scratch_scope():
            request = self._request(query_text, top_k)
            snapshot = self.store.snapshot()
            hits = catalog.search_videos(snapshot, request, self.encoder, metric, top_k)
            return hits.drop("query_id").orderBy("rank").take(top_k)

    def log_interaction(
        self,
        user_id: int,
        video_id: int,
        watch_count: int = defaults.DEFAULT_WATCH_COUNT,
    ) -> Row:
        """Log a watch event and return a ``message`` and the video's ``current_popularity``."""
        event = (user_id, video_id, watch_count)
        receipt = self._apply(event, schemas.INTERACTIONS, watch_log.record_events)
        return receipt.select("message", "current_popularity").first()

    def add_video(self, video_id: int, title: str, category: str) -> Row:
        """Add a video unless its id already exists, and return the ``status`` and a ``message``."""
        insert_videos = partial(catalog.admit_videos, encoder=self.encoder)
        receipt = self._apply(
            (video_id, title, category), schemas.VIDEO_DETAILS, insert_videos
        )
        return receipt.select("status", "message").first()

    def export_csv(self) -> None:
        """Export the catalog and watch log as CSV tables that can be loaded on restart."""
        snapshot = self.store.snapshot()
        videos = SAVED_CATALOG.conform(catalog.read_catalog(snapshot))
        export_catalog(videos, csv_folder(snapshot.root, "videos"))
        export_csv(
            snapshot.read(watch_log.WATCH_LOG),
            csv_folder(snapshot.root, "interactions"),
        )

    def compact(self) -> None:
        """Compact the small files left by appended batches. Do not run while a stream is active."""
        receipt_tables = catalog.SUBMISSION_RECEIPTS, watch_log.EVENT_RECEIPTS
        with self.store.commit() as commit:
            for table in (catalog.VIDEOS, watch_log.TOTALS, *receipt_tables):
                if len(commit.base.batches(table)) > 1:
                    table.fold(commit)
            if len(commit.base.batches(watch_log.WATCH_LOG)) > 1:
                commit.replace(
                    watch_log.WATCH_LOG,
                    commit.read(watch_log.WATCH_LOG).hint("rebalance"),
                )

    def _request(self, query_text: str, top_k: int) -> DataFrame:
        if top_k < 1:
            raise ValueError(f"top_k must be at least 1, not {top_k}")
        schema = "query_id BIGINT, query_text STRING, top_k INT"
        request = create_small_table(self.store.spark, [(0, query_text, top_k)], schema)
        return encode_requests_once(request, self.encoder)

    def _apply(
        self,
        values: tuple,
        schema: str,
        handler: Callable[[Commit, DataFrame], DataFrame],
    ) -> DataFrame:
        with scratch_scope(), self.store.commit() as commit:
            seq = commit.positions[_FEED] = (
                commit.base.positions.get(_FEED, _FIRST_SEQ) + 1
            )
            request = create_small_table(
                self.store.spark, [(seq, *values)], f"seq BIGINT, {schema}"
            )
            return handler(commit, request)
