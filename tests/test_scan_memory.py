"""Tests that a search scan task copies and emits its matches in small batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelrank import limits
from reelrank.functions.matrices import to_vectors
from reelrank.search.exact import ExactIndex
from tests.support.runs import session_with

PROBES, K, MATCH_BYTES = 5000, 100, 48


def measure_task_peak_memory(
    monkeypatch, session, num_videos: int, input_table: pa.Table
) -> int:
    """Run a search task on ``input_table`` in-process and return its peak Arrow memory in bytes."""
    tasks, dataframe_cls = [], type(session.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def capture_task(self, task, schema):
        tasks.append(task)
        return map_in_arrow(self, task, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_task)
    items_df = session.createDataFrame(points("item", num_videos))
    ExactIndex(items_df, dimension=2).matches(session.createDataFrame(probes()))

    peak_bytes, baseline_bytes, concat_tables = (
        0,
        pa.total_allocated_bytes(),
        pa.concat_tables,
    )

    def concat_and_track_peak(tables):
        nonlocal peak_bytes
        combined = concat_tables(tables)
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        return combined

    monkeypatch.setattr(pa, "concat_tables", concat_and_track_peak)
    match_counts = np.zeros((PROBES, K), int)
    for batch in tasks[0](iter(input_table.to_batches(PROBES))):
        np.add.at(
            match_counts, (batch["probe"].to_numpy(), batch["item"].to_numpy()), 1
        )
    assert (match_counts == 1).all()
    return peak_bytes


def points(id_column: str, count: int, step: float = 1.0) -> pa.Table:
    coordinates = np.column_stack([step * np.arange(count), np.ones(count)]).astype(
        np.float32
    )
    return pa.table({id_column: np.arange(count), "embedding": to_vectors(coordinates)})


def probes() -> pa.Table:
    """Build probes to the left of the items, so each has the first ``K`` items as its nearest."""
    return points("probe", PROBES, -0.01).append_column("k", pa.array([K] * PROBES))


def test_merging_video_blocks_keeps_one_copy_of_matches(spark, monkeypatch):
    monkeypatch.setattr(ExactIndex, "size", lambda self: 10**7)
    session = session_with(spark, {limits.TILE_VALUES.key: 2 * PROBES})
    num_videos = 4 * PROBES
    shuffled_items = points("item", num_videos).take(
        np.random.default_rng(0).permutation(num_videos)
    )
    assert (
        measure_task_peak_memory(monkeypatch, session, num_videos, shuffled_items)
        < 1.2 * PROBES * K * MATCH_BYTES
    )


def test_broadcast_catalog_search_does_not_buffer_matches(spark, monkeypatch):
    assert (
        measure_task_peak_memory(monkeypatch, spark, 2 * K, probes())
        < 0.1 * PROBES * K * MATCH_BYTES
    )
