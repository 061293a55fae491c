"""Test that both PageRank execution paths give the same scores and that shuffles stay small."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank import limits
from reelrank.operators import graphs
from reelrank.sources.small_tables import create_small_table
from tests.support.compare import rows
from tests.support.runs import session_with
from tests.support.shuffles import record_shuffle_metrics


@pytest.mark.parametrize(("steps", "room"), [(0, 100), (3, 100), (4, 100), (3, 2)])
def test_scores_match_power_iteration(spark, steps, room):
    edges = [(0, 5), (0, 3), (0, 4), (1, 3), (2, 4), (2, 3)]
    adjacency = np.zeros((6, 6))
    expected = np.full(6, 1 / 6)
    for user_id, video_id in edges:
        adjacency[user_id, video_id] = adjacency[video_id, user_id] = 1
    for _ in range(steps):
        expected = 0.15 / 6 + 0.85 * adjacency @ (expected / adjacency.sum(axis=0))
    session = session_with(spark, {limits.PAIRS_PER_TILE.key: room})
    ranked_df = graphs.compute_video_pagerank(
        create_small_table(session, edges, "user_id LONG, video_id LONG"), steps
    )
    assert [
        score for _, score in rows(ranked_df, "video_id", "score")
    ] == pytest.approx(expected[3:])


def test_extra_iterations_do_not_shuffle_per_user_scores(spark, monkeypatch):
    session = session_with(spark, {})
    shuffle_counts = record_shuffle_metrics(
        monkeypatch, graphs, session, "shuffleRecordsWritten"
    )
    totals = []
    for steps in (2, 4):
        graphs.compute_video_pagerank(
            session.range(5000).selectExpr("id user_id", "id % 3 video_id"), steps
        )
        totals.append(sum(shuffle_counts))
        shuffle_counts.clear()
    assert totals[1] - totals[0] < 5000
