"""Test that sketch-based estimates are within tolerance of the exact values."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from reelrank.plans import popularity, popularity_sql, shared_sql
from tests.support.compare import rows, run_sql
from tests.support.runs import parametrize_jobs
from tests.support.tables import write_tables

EXACT_VIEWERS = f"""
    SELECT video_id, count(DISTINCT user_id) FROM {shared_sql.FULL_LOG}
    WHERE video_id IS NOT NULL GROUP BY ALL"""


@parametrize_jobs(popularity.approx_unique_viewers)
def test_distinct_viewers(outcome):
    estimates = dict(rows(outcome.result))
    exact = dict(rows(run_sql(outcome.folder, EXACT_VIEWERS)))
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[video_id] - count) <= 0.03 * count
        for video_id, count in exact.items()
    )


def test_new_viewers_are_merged_without_rereading_the_log(spark, tmp_path):
    interactions = [*((user_id, 1, 1) for user_id in range(60_000)), (None, 2, 1)]
    initial_folder = write_tables(
        tmp_path / "first", interactions=interactions, watch_events=[]
    )
    popularity.approx_unique_viewers(spark, initial_folder, str(tmp_path / "store"))

    events = [(user_id, user_id, 1, 0) for user_id in range(40_000, 100_000)]
    incremental_folder = write_tables(tmp_path / "later", watch_events=events)
    estimates = dict(
        rows(
            popularity.approx_unique_viewers(
                spark, incremental_folder, str(tmp_path / "store")
            )
        )
    )
    assert abs(estimates[1] - 100_000) <= 3000
    assert estimates[2] == 0


@parametrize_jobs(popularity.approx_popularity_quantiles)
def test_popularity_quantiles(outcome):
    scores = defaultdict(list)
    catalog = run_sql(outcome.folder, popularity_sql.CATALOG_WITH_POPULARITY)
    for category, score in rows(catalog, "category", "popularity_score"):
        scores[(category or "").strip(" ").lower()].append(score)

    result = rows(outcome.result)
    assert [row[:2] for row in result] == sorted(
        (name, len(s)) for name, s in scores.items()
    )
    for category, _, *quantiles in result:
        values = np.array(scores[category])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert np.mean(values < quantile) <= probability + 0.005
            assert np.mean(values <= quantile) >= probability - 0.005
