"""Top-k tables updated incrementally from events: category leaders and daily trending videos."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from reelrank.operators.admission import filter_categorised_videos
from reelrank.operators.lookup import filter_by_keys
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.popularity import with_popularity
from reelrank.operators.skew import materialize_if_large, salted_join
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Commit, Table
from reelrank.state.aggregates import Aggregate
from reelrank.state.catalog import VIDEOS
from reelrank.state.watch_log import TOTALS


def _get_latest_day_totals(day_totals: DataFrame) -> DataFrame:
    """Return the latest total for each day and video, i.e. the one with the most events."""
    aggregations = max_by("watches", "events").alias("watches"), F.max("events").alias(
        "events"
    )
    return day_totals.groupBy("day", "video_id").agg(*aggregations)


CATEGORY_LEADERS = Table(
    "category_leaders",
    "category STRING, rank INT, video_id BIGINT, popularity_score BIGINT",
)
DAY_TOTALS = Aggregate(
    "day_totals",
    "day DATE, video_id BIGINT, watches BIGINT, events BIGINT",
    key="video_id",
    combine=_get_latest_day_totals,
)
DAILY_TRENDING = Table(
    "daily_trending",
    "day DATE, rank INT, video_id BIGINT, watches BIGINT, events BIGINT",
)


def _get_top_k(
    df: DataFrame, group_column: str, score_column: str, k: int
) -> DataFrame:
    return top_k_per_group(df, [group_column], [desc(score_column), "video_id"], k)


def _get_top_k_candidates(
    top_k_df: DataFrame,
    updates_df: DataFrame,
    read_all_scores: Callable[[], DataFrame],
    group_column: str,
    score_column: str,
) -> DataFrame:
    """Return the rows that could rank in the top k after the score changes in ``updates_df``.

    These are usually just the current top k and the updated rows. Other videos can only qualify
    if a negative count lowered a ranked video's score, so only then is ``read_all_scores`` called.
    """
    join_keys = [group_column, "video_id"]
    candidates = updates_df.unionByName(
        top_k_df.drop("rank").join(updates_df, join_keys, "left_anti")
    )
    previous_scores = top_k_df.select(*join_keys, col(score_column).alias("before"))
    decreased_scores = updates_df.join(previous_scores, join_keys).filter(
        col(score_column) < col("before")
    )
    if decreased_scores.isEmpty():
        return candidates
    affected_groups = materialize(decreased_scores.select(group_column).distinct())
    group_scores = salted_join(
        read_all_scores(), affected_groups, group_column, "left_semi"
    )
    return candidates.unionByName(group_scores).distinct()


def _get_popularity_scores(videos: DataFrame, totals: DataFrame) -> DataFrame:
    scored_videos = with_popularity(filter_categorised_videos(videos), totals)
    return scored_videos.select("category", "video_id", "popularity_score")


def rank_category_leaders(commit: Commit, k: int) -> None:
    """Compute and store each category's ``k`` most popular videos from the full catalog."""
    scores = _get_popularity_scores(commit.read(VIDEOS), commit.read(TOTALS))
    commit.replace(
        CATEGORY_LEADERS, _get_top_k(scores, "category", "popularity_score", k)
    )


def update_leaders(commit: Commit, new_totals: DataFrame, k: int) -> None:
    """Incrementally update the category leaders from the totals changed in this commit."""
    videos = commit.read(VIDEOS)
    ranking_columns = ("category", "popularity_score")
    affected_videos = filter_by_keys(videos, new_totals, "video_id")
    updates_df = materialize_if_large(
        _get_popularity_scores(affected_videos, new_totals)
    )

    def read_all_scores() -> DataFrame:
        return _get_popularity_scores(videos, commit.read(TOTALS))

    candidates = _get_top_k_candidates(
        commit.read(CATEGORY_LEADERS), updates_df, read_all_scores, *ranking_columns
    )
    commit.replace(CATEGORY_LEADERS, _get_top_k(candidates, *ranking_columns, k))


def update_trending(commit: Commit, day_totals: DataFrame, k: int) -> None:
    """Upsert totals per day and video, and re-rank the affected days regardless of their age."""
    DAY_TOTALS.add(commit, day_totals)
    ranking_columns = ("day", "watches")
    read_all_scores = partial(commit.read, DAY_TOTALS)
    candidates = _get_top_k_candidates(
        commit.read(DAILY_TRENDING), day_totals, read_all_scores, *ranking_columns
    )
    commit.replace(DAILY_TRENDING, _get_top_k(candidates, *ranking_columns, k))
