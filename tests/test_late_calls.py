"""Test that late and duplicate events count exactly once and deduplication scans few receipts."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from reelrank import limits
from reelrank.operators.extracts import Periods
from reelrank.plans.popularity import backfill_interactions
from reelrank.sources import schemas
from reelrank.sources.inputs import read_input
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from reelrank.state import feeds
from reelrank.state.watch_log import EVENT_RECEIPTS, EVENTS, WATCH_LOG, TOTALS
from tests.support.compare import rows
from tests.support.faults import power_cut, writes_version
from tests.support.runs import session_with
from tests.support.scans import collect_with_scan_count
from tests.support.tables import write_tables

RECEIPT_COUNT = 300_000


@pytest.fixture(scope="module")
def recording(tmp_path_factory) -> str:
    """Write 5 logged watches of one video, and events whose timestamps decrease as seq grows."""
    events = [
        (1, 7, 1, 1000, None),
        (2, 7, 1, 100, datetime(1970, 1, 1, tzinfo=UTC)),
        (3, 7, 1, None, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)),
        (4, 7, 1, 10, datetime(1969, 12, 25, tzinfo=UTC)),
    ]
    folder = tmp_path_factory.mktemp("recording")
    return write_tables(folder, interactions=[(7, 1, 5)], watch_events=events)


def test_very_late_event_scans_only_matching_receipt_page(spark, tmp_path, monkeypatch):
    session = session_with(spark, {limits.SMALL_INPUT_BYTES.key: 0})
    store = Store(session, str(tmp_path))
    filler_exprs = (f"1L {name}" for name in store.read(EVENT_RECEIPTS).columns[1:])
    even_receipts_df = session.range(RECEIPT_COUNT).selectExpr(
        "2 * id seq", *filler_exprs
    )
    with store.commit() as commit:
        EVENT_RECEIPTS.replace(commit, even_receipts_df)
        EVENTS.advance(commit, last_seq := 2 * RECEIPT_COUNT - 2)

    monkeypatch.setattr(feeds, "materialize", lambda df: df)
    batch = [(seq, 1, 1, 1) for seq in (4, 5, last_seq, last_seq + 1)]
    events_df = create_small_table(
        session, batch, f"seq BIGINT, {schemas.INTERACTIONS}"
    )
    pending, rows_scanned = collect_with_scan_count(
        EVENTS.pending(store.snapshot(), events_df).select("seq")
    )
    assert pending == [(5,), (last_seq + 1,)]
    assert 0 < rows_scanned <= RECEIPT_COUNT / 50


def test_extracts_overlap_and_put_null_timestamps_last(spark, recording):
    extracts = Periods(7, overlap_days=1).extracts(
        read_input(spark, recording, "watch_events")
    )
    assert [[seq for (seq,) in rows(df, "seq")] for df in extracts] == [
        [3, 4],
        [2, 3],
        [1],
    ]


@pytest.mark.parametrize("lengths", [(0, 0), (7, -1)])
def test_invalid_periods_are_rejected(lengths):
    with pytest.raises(ValueError, match="a period needs a day"):
        Periods(*lengths)


def test_interrupted_backfill_resumes_compacts_receipts_and_is_idempotent(
    spark, recording, tmp_path
):
    store = Store(
        session_with(spark, {limits.COMPACTION_BATCHES.key: 2}), str(tmp_path)
    )
    with power_cut(store, writes_version(3)):
        backfill_interactions(store.spark, recording, store.root)

    first_period = date(1969, 12, 25)
    second_period = date(1970, 1, 1)
    expected = [
        (1, None, 1116),
        (2, second_period, 116),
        (3, first_period, 6),
        (4, first_period, 16),
    ]
    for _ in range(2):
        receipts_df = backfill_interactions(store.spark, recording, store.root)
        assert (
            rows(receipts_df, "seq", "period_start", "current_popularity") == expected
        )
        assert store.snapshot().version == 4
    assert rows(store.read(TOTALS)) == [(1, 1116, 5)]
    assert [
        len(store.snapshot().batches(table)) for table in (EVENT_RECEIPTS, WATCH_LOG)
    ] == [1, 4]
