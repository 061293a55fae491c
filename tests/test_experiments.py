"""Test deterministic arm assignment and effect adjustment for pre-experiment watch activity."""

from __future__ import annotations

import hashlib

import pytest

from reelrank.plans.evaluation import ab_test_readout
from tests.support.compare import rows
from tests.support.tables import write_tables


def is_treated(user: int) -> bool:
    return hashlib.md5(f"new ranker:{user}".encode()).hexdigest() >= "8"


def test_detects_small_effect_despite_high_user_variance(spark, store, tmp_path):
    users = range(-5, 400)
    pre_period = [(user, None, 1) for user in users for _ in range(user % 30)]
    event_users = [
        user for user in [*users, 999] for _ in range(user % 30 + is_treated(user))
    ]
    folder = write_tables(
        tmp_path,
        users=[(user,) for user in users],
        interactions=[*pre_period, (None, 1, 1)],
        watch_events=[(seq, user, 7, 0) for seq, user in enumerate(event_users)],
    )
    readout_df = ab_test_readout(spark, folder, store.root, experiment="new ranker")

    expected_arms = [
        (user, "treatment" if is_treated(user) else "control") for user in users
    ]
    assert rows(store.read("experiment_arms"), "user_id", "arm") == expected_arms
    events_row, videos_row, _ = readout_df.collect()
    assert events_row.control_users + events_row.treatment_users == len(users)
    assert (
        events_row.effect == pytest.approx(1, abs=0.02) and events_row.std_error < 0.01
    )
    assert videos_row.effect == pytest.approx(
        videos_row.treatment_mean - videos_row.control_mean
    )
