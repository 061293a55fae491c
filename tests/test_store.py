"""Tests for atomic commits, bounded pointer file size and scratch space cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from reelrank.sources import scratch
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store, Table
from tests.support.compare import rows
from tests.support.faults import power_cut

NOTES = Table("notes", "id BIGINT, text STRING")
DRAFTS = Table("drafts", NOTES.columns, partitioned_by=("text",))


def append(store: Store, table: Table, *new_rows: tuple) -> None:
    with store.commit() as commit:
        commit.append(table, create_small_table(store.spark, new_rows, table.columns))


def test_unwritten_tables_are_empty_or_missing(store):
    assert store.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert store.read(NOTES).isEmpty() and not store.has(NOTES)
    with pytest.raises(FileNotFoundError, match="results"):
        store.read("results")


def test_changes_are_visible_only_after_commit(store):
    append(store, NOTES, (1, "old"))
    old_snapshot = store.snapshot()
    with store.commit() as commit:
        commit.append(
            NOTES, create_small_table(store.spark, [(1, "old")], NOTES.columns)
        )
        assert rows(commit.read(NOTES)) == [(1, "old")] * 2
        assert rows(Store(store.spark, store.root).read(NOTES)) == [(1, "old")]
    assert rows(store.read(NOTES)) == [(1, "old")] * 2
    assert rows(old_snapshot.read(NOTES)) == [(1, "old")]


def test_failed_write_aborts_entire_commit(store):
    numbers_df = store.spark.range(3)
    store.publish(good=numbers_df)
    failing_df = numbers_df.selectExpr("int(raise_error('disk on fire'))")
    with pytest.raises(PySparkException, match="disk on fire"):
        store.publish(good=numbers_df.limit(1), bad=failing_df)
    assert rows(store.read("good")) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("table", [NOTES, DRAFTS], ids=["plain", "partitioned"])
@pytest.mark.parametrize("again", [[(2, "b")], []], ids=["replayed", "given up"])
def test_interrupted_batch_leaves_no_orphan_rows_in_parquet_files(store, table, again):
    append(store, table, (1, "a"))
    with power_cut(store):
        append(store, table, (2, "b"))
    append(store, table, *again)
    append(store, table, (3, None))
    expected = [(1, "a", 0), *((*row, 1) for row in again), (3, None, 2)]
    assert rows(store.read(table)) == [row[:2] for row in expected]
    raw_df = store.spark.read.parquet(f"{store.root}/{table.name}")
    assert rows(raw_df, "id", "text", "batch") == expected


def test_pointer_size_does_not_grow_with_batch_count(store):
    def get_pointer_sizes() -> list[int]:
        return [
            path.stat().st_size for path in Path(store.root).glob("_published/[!.]*")
        ]

    sizes = []
    for note_id in range(9):
        append(store, NOTES, (note_id, None))
        sizes.append(get_pointer_sizes())
    assert sizes[1:] == [sizes[1]] * 8 and len(sizes[1]) == 2
    assert store.read(NOTES).count() == 9


@pytest.mark.parametrize("remains", ["", '{"version": 3, "tab'])
def test_truncated_pointer_falls_back_to_previous_version(store, remains):
    append(store, NOTES, (1, "a"))
    append(store, NOTES, (2, "b"))
    Path(store.root, "_published/1.json").write_text(remains)
    assert store.snapshot().version == 2
    append(store, NOTES, (3, "c"))
    assert rows(store.read(NOTES), "id") == [(1,), (2,), (3,)]

    for slot in (0, 1):
        Path(store.root, f"_published/{slot}.json").write_text(remains)
    with pytest.raises(OSError, match="can be read"):
        store.snapshot()


def test_concurrent_commits_to_different_tables_both_succeed(store):
    with store.commit() as commit:
        commit.append(
            NOTES, create_small_table(store.spark, [(1, "slow")], NOTES.columns)
        )
        append(store, DRAFTS, (1, "quick"))
    assert store.has(NOTES) and store.has(DRAFTS)


def test_first_writer_wins_for_concurrent_commits_to_same_table(store):
    with store.commit() as commit:
        commit.append(
            NOTES, create_small_table(store.spark, [(1, "first")], NOTES.columns)
        )
        with pytest.raises(RuntimeError, match="another writer"):
            append(store, NOTES, (2, "second"))
    with pytest.raises(RuntimeError, match="another writer"), store.commit() as commit:
        append(store, NOTES, (3, "first"))
        commit.append(
            NOTES, create_small_table(store.spark, [(4, "second")], NOTES.columns)
        )
    assert rows(store.read(NOTES)) == [(1, "first"), (3, "first")]


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_path = get_file_path(scratch.materialize(spark.range(3)))
        assert scoped_path.exists() and scoped_path.is_relative_to(
            urlparse(scratch.get_scratch_root(spark)).path
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
