"""Tests that full-log aggregations use more tasks, rather than larger ones, as the log grows."""

from __future__ import annotations

import pytest

from reelrank import limits
from reelrank.operators import experiments
from reelrank.operators.skew import estimate_input_bytes, count_task_slots
from reelrank.sources.inputs import read_input, read_log
from tests.support.runs import session_with
from tests.support.shuffles import record_shuffle_metrics
from tests.support.tables import make_minimal_tables, write_tables


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path, users=[(1, "news"), (2, "music")], **make_minimal_tables()
    )


@pytest.fixture
def session(spark, folder):
    """A session configured so that the log needs more than two tasks per core."""
    log_df = read_log(spark, folder)
    bytes_per_task = max(
        1, estimate_input_bytes(log_df) // (2 * count_task_slots(log_df) + 8)
    )
    return session_with(spark, {limits.GROUPED_BYTES.key: bytes_per_task})


def test_compare_arms_scales_partition_count_with_log_size(
    session, folder, monkeypatch
):
    partition_counts = record_shuffle_metrics(
        monkeypatch, experiments, session, "numPartitions"
    )
    log_df = read_log(session, folder)
    users_df = read_input(session, folder, "users")
    experiments.compare_arms(experiments.assign_arms(users_df, "trial"), log_df, log_df)
    assert min(partition_counts) >= 2 * count_task_slots(log_df) + 8
