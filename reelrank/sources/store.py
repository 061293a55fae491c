"""Parquet tables with atomic multi-table commits, so a failed job publishes no partial results.

Each table is a directory partitioned by ``batch``, and every write adds a partition. A single
pointer records each table's first and last batch, so its size is independent of the batch count.
Only one application may write to a store at a time, and only one of its threads to each table.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.concurrency import run_concurrently
from reelrank.sources import files, pointer, scratch
from reelrank.sources.schemas import empty_frame

_lock = threading.RLock()
_active_commits: dict[str, Commit] = {}


@dataclass(frozen=True)
class Table:
    """A stored table with a fixed schema, which reads as empty before its first write.

    ``options`` are passed to the Parquet writer.
    """

    name: str
    columns: str
    partitioned_by: tuple[str, ...] = ()
    options: Mapping[str, int] = field(default_factory=dict, compare=False)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        schema = StructType.fromDDL(self.columns)
        return df.select(*schema.names).to(schema)

    def combined(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches on read. The default keeps all rows."""
        return df


def _table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a store, isolated from later commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def batches(self, table: Table | str) -> range:
        """Return the range of batch IDs that make up a table."""
        metadata = self.tables.get(_table_name(table))
        return range(metadata["first"], metadata["last"] + 1) if metadata else range(0)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table as of this snapshot."""
        batch_ids = self.batches(table)
        df = self.read_batches(table, batch_ids)
        return (
            table.combined(df)
            if isinstance(table, Table) and len(batch_ids) > 1
            else df
        )

    def read_batches(self, table: Table | str, batch_ids: range) -> DataFrame:
        """Read the given batches of a table without merging their rows."""
        if not batch_ids:
            if isinstance(table, Table):
                return empty_frame(self.spark, table.columns)
            raise FileNotFoundError(f"no table {table!r} is stored in {self.root}")
        metadata = self.tables[_table_name(table)]
        table_path = f"{self.root}/{_table_name(table)}"
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        paths = (f"{table_path}/batch={batch_id}" for batch_id in batch_ids)
        if metadata["partitioned"]:
            return reader.option("basePath", table_path).parquet(*paths).drop("batch")
        return reader.parquet(*paths)


class Commit:
    """Changes staged on top of the ``base`` snapshot, invisible to readers until published.

    ``positions`` holds each feed's high-water mark (highest applied sequence number), and
    ``properties`` holds table metadata, such as the encoder.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self.base = store.snapshot()
        self.spark = store.spark
        self.tables: dict[str, dict[str, Any]] = {}
        self.positions: dict[str, int] = {}
        self.properties: dict[str, Any] = {}

    def view(self) -> Snapshot:
        """Return a snapshot that includes this commit's staged table changes."""
        return replace(self.base, tables=self.base.tables | self.tables)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table, including this commit's staged changes."""
        return self.view().read(table)

    def next_batch(self, table: Table | str) -> int:
        """Return the batch ID for the next write to a table."""
        return self.view().batches(table).stop

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        if isinstance(table, Table):
            return self._write(table, table.conform(df), self.next_batch(table))
        return self._write(Table(table, ""), df, self.next_batch(table))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._write(table, table.conform(df), self.view().batches(table).start)

    def replace_all(self, tables: Mapping[Table | str, DataFrame]) -> list[DataFrame]:
        """:meth:`replace` multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def append_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """:meth:`append` to multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.append, *item) for item in tables.items())
        )

    def start_at(self, table: Table, batch_id: int) -> None:
        """Exclude the batches before ``batch_id`` from a stored table."""
        self._reserve(table.name)
        self.tables[table.name] = self.view().tables[table.name] | {"first": batch_id}

    def _reserve(self, table_name: str) -> None:
        with _lock:
            writer = _active_commits.setdefault(f"{self.base.root}/{table_name}", self)
            has_changed = self._store.snapshot().batches(
                table_name
            ) != self.base.batches(table_name)
            if writer is not self or has_changed:
                raise RuntimeError(
                    f"another writer is changing {table_name} in {self.base.root}"
                )

    def _write(self, table: Table, df: DataFrame, first_batch_id: int) -> DataFrame:
        self._reserve(table.name)
        batch_id = self.next_batch(table)
        partition_columns = list(table.partitioned_by)
        path = f"{self.base.root}/{table.name}/batch={batch_id}"
        # Any existing files are unpublished output from an aborted attempt at this batch.
        files.archive_existing(self.spark, path)
        df.write.options(**table.options).parquet(
            path, partitionBy=partition_columns or None
        )
        layout = {
            "schema": df.schema.jsonValue(),
            "partitioned": bool(partition_columns),
        }
        self.tables[table.name] = {"first": first_batch_id, "last": batch_id, **layout}
        return self.view().read_batches(table, range(batch_id, batch_id + 1))


class Store:
    """A directory of tables. ``root`` defaults to a new path under the scratch root."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or scratch.new_scratch_path(spark)
        self._pointer = f"{self.root}/_published"

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        with _lock:
            return Snapshot(
                self.spark, self.root, **pointer.read(self.spark, self._pointer)
            )

    def read(self, table: Table | str) -> DataFrame:
        """Read a table from the latest published snapshot."""
        return self.snapshot().read(table)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the latest published snapshot."""
        return table.name in self.snapshot().tables

    @contextmanager
    def commit(self, overwrite: bool = False) -> Iterator[Commit]:
        """Publish the block's changes atomically, or none of them if it raises.

        With ``overwrite``, the changes replace the entire contents of the store.
        """
        commit = Commit(self)
        try:
            yield commit
            with _lock:
                latest = self.snapshot()
                base = Snapshot(self.spark, self.root) if overwrite else latest
                attrs = ("tables", "positions", "properties")
                state = {
                    attr: getattr(base, attr) | getattr(commit, attr) for attr in attrs
                }
                pointer.write(
                    self.spark, self._pointer, {"version": latest.version + 1, **state}
                )
        finally:
            with _lock:
                for table_path in [
                    path for path, writer in _active_commits.items() if writer is commit
                ]:
                    del _active_commits[table_path]

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the named tables in a single commit."""
        with self.commit() as commit:
            commit.replace_all(tables)
        return self.snapshot()
