"""Tests that stateful jobs are restartable, idempotent and independent of batch boundaries."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.operators.encoders import PRECOMPUTED
from reelrank.operators.popularity import format_receipts
from reelrank.plans import (
    catalog_sql,
    popularity,
    popularity_sql,
    recommendation,
    recommendation_sql,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.schemas import INTERACTIONS
from reelrank.state import catalog, lists, watch_log
from reelrank.state.answers import UNANSWERED_REQUESTS
from reelrank.streaming import jobs as streams
from reelrank.streaming import jobs_sql as streams_sql
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.faults import ends_batch, power_cut, watching_commits
from tests.support.tables import make_minimal_tables, vector, write_tables


@pytest.fixture
def folder(awkward) -> str:
    return awkward.folder


def assert_matches_sql(result_df, folder: str, statement: str) -> None:
    assert_same_rows(rows(result_df), rows(run_sql(folder, statement)))


@pytest.mark.parametrize(
    ("job", "stream", "statement", "after_commit"),
    [
        (
            streams.stream_interaction_receipts,
            "events",
            streams_sql.STREAMED_RECEIPTS,
            False,
        ),
        (streams.stream_add_videos, "submissions", streams_sql.ACCEPTED_VIDEOS, True),
        (
            streams.stream_daily_trending,
            "day_totals",
            streams_sql.DAILY_TRENDING,
            False,
        ),
        (streams.stream_daily_trending, "day_totals", streams_sql.DAILY_TRENDING, True),
    ],
    ids=["lost receipts", "repeated videos", "lost day totals", "repeated day totals"],
)
def test_stream_is_exactly_once_after_crash(
    spark, folder, store, job, stream, statement, after_commit
):
    with power_cut(store, ends_batch(stream, 1), after_commit):
        job(spark, folder, store.root)
    assert_matches_sql(job(spark, folder, store.root, batches=1), folder, statement)


def test_stream_resumes_from_batch_job_state(spark, store, tmp_path):
    events = [(1, 9, 5, None), (2, 9, 5, 10), (3, 9, 5, 100)]
    folders = [
        write_tables(tmp_path / str(n), watch_events=events[:n]) for n in (1, 2, 3)
    ]
    popularity.append_interactions(spark, folders[0], store.root)
    assert rows(streams.stream_popularity(spark, folders[1], store.root)) == [(5, 11)]
    log_df = popularity.append_interactions(spark, folders[2], store.root)
    assert rows(log_df, "watch_count") == [(1,), (10,), (100,)]


NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (popularity.append_interactions, [(9, 5, 1), (9, 5, 100)]),
        (popularity.upsert_popularity, [(5, None, 101, True)]),
        (streams.stream_popularity, [(5, 101)]),
        (streams.stream_category_leaders, [("pets", 1, 5, 101)]),
        (streams.stream_daily_trending, [(NOON.date(), 1, 5, 101, 2)]),
        (streams.stream_ingest_calls, [(n, "/add_video", "rejected") for n in (7, 10)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_seq_is_processed_after_restart(
    spark, store, tmp_path, job, expected
):
    events = [(10, 9, 5, None, NOON), (7, 9, 5, 100, NOON)]
    api_calls = [(10, "/add_video", "{}", NOON), (7, "/add_video", "{}", NOON)]
    for run, num_records in enumerate([1, 2, 2]):
        tables = {
            "watch_events": events[:num_records],
            "api_calls": api_calls[:num_records],
        }
        folder = write_tables(tmp_path / str(run), videos=[(5, "", "Pets")], **tables)
        result = rows(job(spark, folder, store.root))
        assert num_records == 1 or result == expected


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_events(
    spark, folder, store
):
    with store.commit() as commit:
        commit.positions["stream of events"] = 7
    with pytest.raises(StreamingQueryException, match="older than the store"):
        streams.stream_interaction_receipts(spark, folder, store.root)


def test_live_responses_are_consistent_with_their_state_version(spark, folder, store):
    failing_session = spark.newSession()
    with power_cut(store, ends_batch("requests", 0)):
        streams.stream_live_service(failing_session, folder, store.root, batches=2)
    assert not failing_session.streams.active
    snapshots = {store.snapshot().version: store.snapshot()}

    def record_snapshot(snapshot, publish) -> None:
        snapshots[snapshot.version] = snapshot
        publish()

    with watching_commits(store, record_snapshot):
        responses_df = streams.stream_live_service(spark, folder, store.root, batches=1)

    event_receipts_df = format_receipts(store.read(watch_log.EVENT_RECEIPTS))
    assert_matches_sql(event_receipts_df, folder, popularity_sql.EVENT_RECEIPTS)
    columns = ["seq", "video_id", "status", "message"]
    submission_receipts_df = store.read(catalog.SUBMISSION_RECEIPTS).select(*columns)
    assert_matches_sql(submission_receipts_df, folder, catalog_sql.SUBMISSION_RECEIPTS)
    requests_df = read_input(spark, folder, "requests")
    processed_df = responses_df.filter("rank = 1").unionByName(
        store.read(UNANSWERED_REQUESTS), True
    )
    assert rows(processed_df, "query_id") == rows(requests_df, "query_id")

    versions = rows(responses_df.groupBy("state_version").max("query_id"))
    assert len(versions) == 2
    for version, max_query_id in versions:
        snapshot, actual_df = snapshots[version], responses_df.filter(
            f"state_version = {version}"
        )
        served_requests_df = requests_df.join(actual_df, "query_id", "semi")
        expected_df = catalog.recommend_for_requests(
            snapshot, served_requests_df, PRECOMPUTED
        )
        assert rows(actual_df.drop("state_version")) == rows(expected_df)
        prior_events_df = read_input(spark, folder, "watch_events").filter(
            f"seq < {max_query_id}"
        )
        assert prior_events_df.join(
            snapshot.read(watch_log.EVENT_RECEIPTS), "seq", "anti"
        ).isEmpty()


def test_negative_count_promotes_unchanged_video_into_top_k(spark, tmp_path):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    events = [(1, 9, 3, 50, noon), (2, 9, 2, 20, noon), (9, 9, 3, -140, noon)]
    folder = write_tables(tmp_path, **make_minimal_tables(), watch_events=events)
    leaders_df = streams.stream_category_leaders(spark, folder, k=1, batches=2)
    assert rows(leaders_df) == [("pets", 1, 4, 60)]
    trending_df = streams.stream_daily_trending(spark, folder, k=1, batches=2)
    assert rows(trending_df) == [(noon.date(), 1, 2, 20, 1)]


def test_merge_changes_yields_updated_lists_and_is_idempotent(spark, folder, store):
    changes_df = recommendation.refresh_recommendations(spark, folder, store.root)
    expected_df = run_sql(folder, recommendation_sql.RECOMMENDATIONS_AFTER_UPDATES)
    stored_df = store.read(lists.RANKED_LISTS)
    assert (
        rows(stored_df)
        == rows(lists.merge_changes(stored_df, changes_df))
        == rows(expected_df, *stored_df.columns)
    )


def test_repeated_refreshes_return_incremental_changes(spark, store, tmp_path):
    near_match, exact_match = vector(1, 1), vector(1)
    submissions = [
        (1, 2, "", "", near_match),
        (2, 2, "", "", exact_match),
        (3, 3, "", "", exact_match),
    ]
    changes = []
    for num_submissions in (1, 3):
        folder = write_tables(
            tmp_path / str(num_submissions),
            videos=[(1, "", "", vector(0, 1))],
            requests=[(50, "", 1, vector(1))],
            video_submissions=submissions[:num_submissions],
            watch_events=[],
        )
        changes.append(
            rows(recommendation.refresh_recommendations(spark, folder, store.root))
        )
    assert changes == [
        [(50, 1, 1, None), (50, 2, None, 1)],
        [(50, 2, 1, None), (50, 3, None, 1)],
    ]
