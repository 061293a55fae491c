"""Tests that a batch's reads and writes scale with the batch size, not the stored table size."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank import limits
from reelrank.operators import lookup
from reelrank.operators.encoders import PrecomputedEncoder
from reelrank.operators.lookup import filter_by_keys
from reelrank.sources import schemas
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from reelrank.state import catalog, watch_log
from reelrank.state.watch_log import TOTALS
from tests.support.compare import rows
from tests.support.runs import session_with
from tests.support.scans import collect_with_scan_count

ONE_DIM_ENCODER = PrecomputedEncoder(dimension=1)
VIDEO_COUNT = 1_000_000


@pytest.fixture(scope="module")
def large(spark):
    """A session that treats every table as large."""
    return session_with(spark, {limits.SMALL_INPUT_BYTES.key: 0})


def create_store_with_watch_log(session, folder: Path, num_videos: int) -> Store:
    """Create a store with ``num_videos`` videos in its watch log, each watched twice."""
    store = Store(session, str(folder))
    log_df = session.range(num_videos).selectExpr(
        "1L user_id", "id video_id", "2L watch_count"
    )
    with store.commit() as commit:
        watch_log.import_log(commit, log_df)
    return store


def record(store: Store, *events: tuple) -> list[tuple]:
    events_df = create_small_table(
        store.spark, events, f"seq BIGINT, {schemas.INTERACTIONS}"
    )
    with store.commit() as commit:
        return rows(watch_log.record_events(commit, events_df), "current_popularity")


def ids(session, values):
    return create_small_table(
        session, [(value,) for value in values], "video_id BIGINT"
    )


@pytest.mark.parametrize("videos", [2_000, 1_000_000])
def test_rows_written_are_independent_of_table_size(large, tmp_path, videos):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/*/[!.]*.parquet")
        }

    store = create_store_with_watch_log(large, tmp_path, videos)
    before = get_file_mtimes()
    assert (
        record(store, *((n, 1, n * videos // 1000, 5) for n in range(1000)))
        == [(7,)] * 1000
    )

    after = get_file_mtimes()
    assert before.items() <= after.items()
    for table in (TOTALS, watch_log.WATCH_LOG, watch_log.EVENT_RECEIPTS):
        new_files = [
            path for path in after.keys() - before if table.name == path.parts[-3]
        ]
        assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1000
    assert rows(store.read(TOTALS).groupBy("total").count()) == [
        (2, videos - 1000),
        (7, 1000),
    ]


def test_key_lookup_scans_small_fraction_of_totals(large, tmp_path):
    store = create_store_with_watch_log(large, tmp_path, VIDEO_COUNT)
    record(store, (1, 1, 0, -2))
    lookup_ids = range(0, VIDEO_COUNT, 100_000)
    result, rows_scanned = collect_with_scan_count(
        TOTALS.read_for(store.snapshot(), ids(large, lookup_ids))
    )
    assert result == [(0, 0, 2), *((video_id, 2, 1) for video_id in lookup_ids[1:])]
    assert rows_scanned < VIDEO_COUNT / 30


@pytest.mark.parametrize(
    ("videos", "batches"), [(3, [2, 1, 2, 1]), (100_000, [2, 3, 4, 5])]
)
def test_totals_are_compacted_only_when_deltas_exceed_base_size(
    spark, tmp_path, videos, batches
):
    session = session_with(
        spark, {limits.COMPACTION_BATCHES.key: 2, limits.BATCH_OPEN_BYTES.key: 0}
    )
    store = create_store_with_watch_log(session, tmp_path, videos)
    for seq, expected in enumerate(batches, start=1):
        assert record(store, (seq, 1, 0, -1)) == [(2 - seq,)]
        assert len(store.snapshot().batches(TOTALS)) == expected
    assert rows(store.read(TOTALS).filter("video_id < 2")) == [(0, -2, 5), (1, 2, 1)]


@pytest.fixture(scope="module")
def even_ids(large, tmp_path_factory) -> Store:
    """A catalog of one million videos with even IDs, imported in shuffled order."""
    store = Store(large, str(tmp_path_factory.mktemp("catalog")))
    video_id_expr = f"2 * (id * 7919 % {VIDEO_COUNT}) video_id"
    attribute_exprs = "'' title", "'' category", "array(1F) embedding"
    videos_df = large.range(VIDEO_COUNT).selectExpr(video_id_expr, *attribute_exprs)
    with store.commit() as commit:
        catalog.import_videos(commit, videos_df, ONE_DIM_ENCODER)
    return store


@pytest.mark.parametrize(
    ("wanted", "share"),
    [
        ([], 0),
        ([None, -(2**63), 6, 6, 2**63 - 1], 0.01),
        (range(0, 2 * VIDEO_COUNT, 99_999), 0.05),
        ([200_000 * (n // 300) + 3 * n for n in range(3_000)], 0.05),
        (range(0, 2 * VIDEO_COUNT, 19), 1),
    ],
    ids=[
        "none",
        "extremes",
        "scattered",
        "thousands in clusters",
        "too many to collect",
    ],
)
def test_small_batch_scans_small_fraction_of_catalog(even_ids, wanted, share):
    catalog_df = (
        even_ids.snapshot().read_batches(catalog.VIDEOS, range(1)).select("video_id")
    )
    filtered_df = filter_by_keys(catalog_df, ids(even_ids.spark, wanted), "video_id")
    result, rows_scanned = collect_with_scan_count(filtered_df)
    assert result == [
        (n,) for n in sorted(set(wanted) & set(range(0, 2 * VIDEO_COUNT, 2)))
    ]
    assert rows_scanned <= share * VIDEO_COUNT


def test_many_key_ranges_are_split_across_scans(even_ids, monkeypatch):
    monkeypatch.setattr(lookup, "_BYTES_PER_RANGE", 1)
    lookup_ids = range(0, 2 * VIDEO_COUNT, 10_000)
    catalog_df = even_ids.read(catalog.VIDEOS)
    filtered_df = filter_by_keys(
        catalog_df.select("video_id"), ids(even_ids.spark, lookup_ids), "video_id"
    )
    result, rows_scanned = collect_with_scan_count(filtered_df)
    assert result == [(n,) for n in lookup_ids] and rows_scanned <= VIDEO_COUNT / 2


def test_detects_duplicate_ids_from_import_and_earlier_batches(even_ids):
    def submit(*submissions: tuple[int, int]) -> list[tuple]:
        submission_rows = [
            (seq, video_id, "", "", [1.0]) for seq, video_id in submissions
        ]
        submissions_df = create_small_table(
            even_ids.spark, submission_rows, schemas.VIDEO_SUBMISSIONS
        )
        with even_ids.commit() as commit:
            return rows(
                catalog.admit_videos(commit, submissions_df, ONE_DIM_ENCODER),
                "seq",
                "status",
            )

    assert submit((1, 777_777), (2, 777_778)) == [(1, "added"), (2, "duplicate")]
    assert submit((3, 777_777), (4, -1)) == [(3, "duplicate"), (4, "added")]
