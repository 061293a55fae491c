"""Stored recommendation lists, refreshed incrementally without searching the full catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators import ranking
from reelrank.operators.popularity import look_up_popularity
from reelrank.search.exact import ExactIndex
from reelrank.sources.store import Commit, Snapshot, Table
from reelrank.state.watch_log import TOTALS

_LIST_KEY_COLUMNS = ["query_id", "video_id"]
_TOTALS_VERSION_KEY = "lists_ranked_with"

QUERIES = Table(
    "listed_queries", "query_id BIGINT, embedding ARRAY<FLOAT>, top_k BIGINT, k BIGINT"
)
SEARCHED_VIDEOS = Table("searched_videos", "video_id BIGINT")
CANDIDATE_POOLS = Table(
    "pools",
    "query_id BIGINT, video_id BIGINT, top_k BIGINT, pool_rank INT, l2_sq DOUBLE, cosine DOUBLE",
)
RANKED_LISTS = Table("lists", "query_id BIGINT, video_id BIGINT, rank INT")
LIST_CHANGES = Table(
    "list_changes", "query_id BIGINT, video_id BIGINT, old_rank INT, new_rank INT"
)


def list_changes(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the (query, video) pairs whose rank changed. A null rank means not listed."""
    joined_df = old_lists.withColumnRenamed("rank", "old_rank").join(
        new_lists.withColumnRenamed("rank", "new_rank"), _LIST_KEY_COLUMNS, "full"
    )
    return joined_df.filter(~col("old_rank").eqNullSafe(col("new_rank")))


def merge_changes(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in ``changes`` to ``lists``. This is idempotent."""
    upserts = changes.select(*_LIST_KEY_COLUMNS, col("new_rank").alias("rank")).dropna(
        subset="rank"
    )
    return lists.join(changes, _LIST_KEY_COLUMNS, "left_anti").unionByName(upserts)


def _rank_pools(pools: DataFrame, totals: DataFrame) -> DataFrame:
    ranked_df = ranking.rerank_pools(look_up_popularity(pools, totals))
    return ranked_df.filter(ranking.is_in_top_k()).select(*_LIST_KEY_COLUMNS, "rank")


def build_lists(
    commit: Commit, queries: DataFrame, videos: DataFrame, totals: DataFrame
) -> None:
    """Store each query with its candidate pool and ranked list."""
    pools = commit.replace(
        CANDIDATE_POOLS, ranking.retrieve_pools(queries, ExactIndex.of_videos(videos))
    )
    commit.replace_all(
        {
            RANKED_LISTS: _rank_pools(pools, totals),
            QUERIES: queries,
            SEARCHED_VIDEOS: videos,
        }
    )


def lists_are_up_to_date(snapshot: Snapshot) -> bool:
    """Return whether the lists were ranked with the current version of the totals."""
    return snapshot.properties.get(_TOTALS_VERSION_KEY) == snapshot.batches(TOTALS).stop


def refresh_lists(commit: Commit, new_videos: DataFrame) -> None:
    """Merge ``new_videos`` into the pools, re-rank with the stored totals and apply the changes."""
    new_candidates = ranking.retrieve_pools(
        commit.read(QUERIES), ExactIndex.of_videos(new_videos)
    )
    pools = commit.replace(
        CANDIDATE_POOLS,
        ranking.merge_pools(commit.read(CANDIDATE_POOLS), new_candidates),
    )
    old_lists = commit.read(RANKED_LISTS)
    new_lists = _rank_pools(pools, commit.base.read(TOTALS))
    commit.replace(
        RANKED_LISTS,
        merge_changes(
            old_lists, commit.replace(LIST_CHANGES, list_changes(old_lists, new_lists))
        ),
    )
    commit.append(SEARCHED_VIDEOS, new_videos)
    commit.properties[_TOTALS_VERSION_KEY] = commit.base.batches(TOTALS).stop
