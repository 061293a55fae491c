"""Test that trained models handle edge-case input and survive a save/load round trip."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from reelrank.models.categories import CategoryClassifier
from reelrank.models.local_encoder import LocalEncoder
from reelrank.operators.encoders import encode_videos
from reelrank.sources.inputs import read_input
from reelrank.sources.small_tables import create_small_table
from reelrank.sources.store import Store
from tests.support.brute_force import collect_ranked_lists, read_records
from tests.support.compare import rows
from tests.support.tables import make_minimal_tables, vector, write_tables


def read_seen_videos(folder: str) -> dict[int, set[int]]:
    seen = defaultdict(set)
    for record in read_records(folder, "interactions"):
        if record["user_id"] is not None:
            seen[record["user_id"]].add(record["video_id"])
    return seen


def check_personal_lists(result, folder: str) -> None:
    """Assert that each registered user gets five distinct unseen catalog videos, best first.

    Users with fewer than five unseen videos must get all of them.
    """
    catalog_ids = {record["video_id"] for record in read_records(folder, "videos")}
    ranked_lists = collect_ranked_lists(result, "user_id")
    seen = read_seen_videos(folder)
    for user_id in (record["user_id"] for record in read_records(folder, "users")):
        sort_keys = [
            (-entry["score"], entry["video_id"])
            for entry in ranked_lists.pop(user_id, [])
        ]
        recommended = {video_id for _, video_id in sort_keys}
        unseen = catalog_ids - seen[user_id]
        assert len(recommended) == len(sort_keys) == min(5, len(unseen))
        assert recommended <= unseen
        assert sort_keys == sorted(sort_keys) and all(
            math.isfinite(cost) for cost, _ in sort_keys
        )
    assert not ranked_lists


def test_single_category_classifier_always_predicts_that_category(pocket, tmp_path):
    videos_df = read_input(*pocket, "videos")
    store = Store(pocket.spark, str(tmp_path))
    with store.commit() as commit:
        CategoryClassifier.fit(videos_df).save(commit)
    predictions_df = CategoryClassifier.load(store.snapshot()).predict(videos_df)
    assert rows(predictions_df, "predicted_category") == [("pets",)] * 7


def test_saved_local_encoder_ignores_case_and_handles_unseen_text(spark, tmp_path):
    videos = [(1, "cat", "", vector(1)), (2, "dog", None, vector(-1))]
    trained = LocalEncoder.fit(
        read_input(spark, write_tables(tmp_path, videos=videos), "videos")
    )
    store = Store(spark, str(tmp_path / "store"))
    with store.commit() as commit:
        trained.save(commit)
    encoder = LocalEncoder.load(store.snapshot())
    assert encoder.name == trained.name

    titles = [(title, None) for title in ("dog", "DOG!", "", "unheard of")]
    encoded_df = encode_videos(
        create_small_table(spark, titles, "title STRING, category STRING"), encoder
    )
    vectors = dict(rows(encoded_df, "title", "embedding"))
    assert vectors["dog"] == vectors["DOG!"] == vector(-1)
    assert np.linalg.norm(vectors[""]) == np.linalg.norm(vectors["unheard of"]) == 1
