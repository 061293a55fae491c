"""Exactly-once processing of service calls into a store, across jobs and with late arrivals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.store import Commit, Snapshot, Store
from reelrank.state.aggregates import SortedTable

DEFAULT_NUM_BATCHES = 3


def _get_min_max(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.toDF("number").agg(F.min("number"), F.max("number")).first())


@dataclass(frozen=True)
class Feed:
    """A stream of calls of one type, keyed by a unique ``seq``. A receipt marks a call as applied."""

    name: str
    receipts: SortedTable

    def receipts_of(self, snapshot: Snapshot, calls: DataFrame) -> DataFrame:
        """Return the stored receipts for ``calls``, regardless of which job applied them.

        Small lookups read only the Parquet pages that could contain their ``seq``, however old.
        """
        return self.receipts.read_for(snapshot, calls)

    def pending(self, snapshot: Snapshot, calls: DataFrame) -> DataFrame:
        """Return the calls that have not yet been applied to the store."""
        if self.name not in snapshot.positions:
            return calls
        return self._pending(snapshot, calls, *_get_min_max(calls.select("seq")))

    def claim(self, commit: Commit, calls: DataFrame) -> DataFrame:
        """Advance the high-water mark and return pending calls, which this commit must apply."""
        min_seq, max_seq = _get_min_max(calls.select("seq"))
        if max_seq is not None:
            self.advance(commit, max_seq)
        return self._pending(commit.base, calls, min_seq, max_seq)

    def advance(self, commit: Commit, max_seq: int) -> None:
        """Advance the feed's high-water mark to at least ``max_seq`` in this commit."""
        commit.positions[self.name] = max(
            max_seq, commit.base.positions.get(self.name, max_seq)
        )

    def _pending(
        self,
        snapshot: Snapshot,
        calls: DataFrame,
        min_seq: int | None,
        max_seq: int | None,
    ) -> DataFrame:
        # Calls above the high-water mark are new and need no receipt lookup.
        if min_seq is None or min_seq > (
            high_water_mark := snapshot.positions.get(self.name, min_seq - 1)
        ):
            return calls
        needs_lookup = col("seq").between(min_seq, min(max_seq, high_water_mark))
        applied_df = self.receipts_of(snapshot, calls.filter(needs_lookup)).filter(
            needs_lookup
        )
        return materialize(calls.join(applied_df.select("seq"), "seq", "left_anti"))


def compute_batch_ranges(
    seq_dfs: list[DataFrame], batches: int
) -> list[tuple[int, int]]:
    """Split the overall value range of single-column DataFrames into inclusive, ascending ranges."""
    if batches < 1:
        raise ValueError(f"there must be at least one batch, not {batches}")
    min_seq, max_seq = _get_min_max(reduce(DataFrame.union, seq_dfs))
    if min_seq is None:
        return []
    width = (max_seq - min_seq) // batches + 1
    return [
        (start, min(start + width - 1, max_seq))
        for start in range(min_seq, max_seq + 1, width)
    ]


def apply_in_batches(
    store: Store,
    calls_by_feed: Mapping[Feed, DataFrame],
    apply_batch: Callable[..., object],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Commit ``apply_batch(commit, *dfs)`` for consecutive ``seq`` ranges of the pending calls.

    ``apply_batch`` must store receipts for its calls. A rerun then processes only new calls, even
    if lower ``seq`` values have arrived since or the batch boundaries differ.
    """
    snapshot = store.snapshot()
    pending_dfs = [
        feed.pending(snapshot, calls) for feed, calls in calls_by_feed.items()
    ]
    for min_seq, max_seq in compute_batch_ranges(
        [calls.select("seq") for calls in pending_dfs], batches
    ):
        with scratch_scope(), store.commit() as commit:
            apply_batch(
                commit,
                *(
                    calls.filter(col("seq").between(min_seq, max_seq))
                    for calls in pending_dfs
                ),
            )
            for feed in calls_by_feed:
                feed.advance(commit, max_seq)


def apply_extracts(
    store: Store,
    feed: Feed,
    extracts: Iterable[DataFrame],
    apply_batch: Callable[[Commit, DataFrame], object],
) -> None:
    """Commit ``apply_batch(commit, calls)`` for the pending calls of each extract in turn.

    Extracts may overlap or be out of ``seq`` order. Those with no pending calls are skipped.
    """
    for extract in extracts:
        with scratch_scope():
            calls = feed.pending(store.snapshot(), extract)
            if (max_seq := _get_min_max(calls.select("seq"))[1]) is not None:
                with store.commit() as commit:
                    apply_batch(commit, calls)
                    feed.advance(commit, max_seq)
