"""Merge-on-read tables, such as totals and receipts, that each batch updates by appending a delta.

Write volume therefore scales with the batch size rather than the table size. Deltas are merged
when the table is read and periodically compacted into a single batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelrank import limits
from reelrank.operators.lookup import SMALL_PAGE_OPTIONS, sort_by_key, filter_by_keys
from reelrank.operators.skew import estimate_input_bytes
from reelrank.sources.store import Commit, Snapshot, Table


def needs_compaction(snapshot: Snapshot, table: Table) -> bool:
    """Return whether a table's deltas cost at least as much to read as its base (first) batch.

    Compaction then writes at most twice that cost, so its amortized cost per batch does not grow
    with the table. Sizes are only checked every few batches.
    """
    batch_ids = snapshot.batches(table)
    delta_ids = batch_ids[1:]
    if not delta_ids or len(delta_ids) % limits.COMPACTION_BATCHES.of(snapshot.spark):
        return False
    base_bytes, delta_bytes = (
        estimate_input_bytes(snapshot.read_batches(table, ids))
        for ids in (batch_ids[:1], delta_ids)
    )
    return (
        delta_bytes + len(delta_ids) * limits.BATCH_OPEN_BYTES.of(snapshot.spark)
        >= base_bytes
    )


@dataclass(frozen=True, kw_only=True)
class SortedTable(Table):
    """A table sorted by its integer lookup column, ``key``."""

    key: str
    options: Mapping[str, int] = field(
        default_factory=SMALL_PAGE_OPTIONS.copy, compare=False
    )

    def read_for(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``. The scan skips most other rows."""
        batch_ids = snapshot.batches(self)
        df = filter_by_keys(snapshot.read_batches(self, batch_ids), keys_df, self.key)
        return self.combined(df) if len(batch_ids) > 1 else df

    def replace(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return commit.replace(self, sort_by_key(df, self.key))

    def add(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append a delta, compact if needed, and return the delta, read back from storage."""
        delta_df = commit.append(self, df.sortWithinPartitions(self.key))
        if needs_compaction(commit.view(), self):
            self.fold(commit)
        return delta_df

    def fold(self, commit: Commit) -> None:
        """Compact the table into a single batch without changing its contents."""
        self.replace(commit, commit.read(self))


@dataclass(frozen=True, kw_only=True)
class Aggregate(SortedTable):
    """A table whose batches hold partial aggregates, which ``combine`` merges by key.

    ``combine`` must be idempotent and must leave the rows of a single batch unchanged.
    """

    combine: Callable[[DataFrame], DataFrame]

    def combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df)
