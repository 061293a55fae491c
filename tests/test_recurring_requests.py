"""Test that recurring requests search only newly added videos and still match a full search."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank import limits
from reelrank.operators.encoders import PRECOMPUTED
from reelrank.search.exact import ExactIndex
from reelrank.sources import schemas
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from reelrank.state import answers, catalog, startup, watch_log
from tests.support.compare import rows
from tests.support.runs import session_with
from tests.support.tables import vector, write_tables

FIRST = (2, vector(1, 1))
SECOND = (3, vector(-1, 2))


@pytest.mark.parametrize("fold_batches", [16, 2], ids=["appended", "folded"])
def test_recurring_request_searches_only_new_videos(
    spark, tmp_path, monkeypatch, fold_batches
):
    session = session_with(spark, {limits.COMPACTION_BATCHES.key: fold_batches})
    store = Store(session, str(tmp_path / "store"))
    seqs = iter(range(999))
    search_sizes = []
    points = np.random.default_rng(1).integers(-3, 4, (50, 2))
    videos = [(100 + n, "", "", vector(*point)) for n, point in enumerate(points)]
    startup.rebuild_catalog(
        store, write_tables(tmp_path / "all", videos=videos), PRECOMPUTED
    )
    original_matches = ExactIndex.matches

    def spy_matches(index, probes):
        if probes.sparkSession is session:
            search_sizes.append((probes.count(), index.items.count()))
        return original_matches(index, probes)

    def run_queries(*queries: tuple) -> list[tuple[int, int]]:
        """Verify the recommendations and return (request count, video count) for each search."""
        calls = [(next(seqs), "", *query) for query in queries]
        requests_df = create_small_table(session, calls, schemas.REQUESTS)
        expected = rows(
            catalog.recommend_for_requests(store.snapshot(), requests_df, PRECOMPUTED)
        )
        search_sizes.clear()
        with monkeypatch.context() as patch, store.commit() as commit:
            patch.setattr(ExactIndex, "matches", spy_matches)
            answers.record_answers(commit, requests_df, PRECOMPUTED)
        actual_df = store.read(answers.RECOMMENDATIONS).filter(
            f"query_id >= {calls[0][0]}"
        )
        assert rows(actual_df.drop("state_version")) == expected
        return sorted(search_sizes)

    def add_videos(*embeddings: list[float]) -> None:
        calls = [
            (seq := next(seqs), seq, "", "", embedding) for embedding in embeddings
        ]
        event_df = create_small_table(
            session, [(seq, 1, seq, 500, None)], schemas.WATCH_EVENTS
        )
        with store.commit() as commit:
            submissions_df = create_small_table(
                session, calls, schemas.VIDEO_SUBMISSIONS
            )
            catalog.admit_videos(commit, submissions_df, PRECOMPUTED)
            watch_log.record_events(commit, event_df)

    assert run_queries(FIRST, FIRST) == [(1, 50)]
    assert run_queries(FIRST) == []
    add_videos(vector(1, 1), vector(9, 9))
    assert run_queries(FIRST, SECOND) == [(1, 2), (1, 52)]
    add_videos(vector(-1, 2))
    assert run_queries(FIRST) == [(1, 1)]
    add_videos(vector(1, 1.5), vector(-1, 2.5), vector())
    assert run_queries(FIRST, SECOND, (1, FIRST[1])) == [(1, 3), (1, 4), (1, 56)]

    startup.rebuild_catalog(
        store, write_tables(tmp_path / "few", videos=videos[:5]), PRECOMPUTED
    )
    assert run_queries(FIRST, SECOND) == [(2, 11)]
