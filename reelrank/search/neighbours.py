"""Nearest-neighbour joins between a table of queries and an exact or approximate index."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from reelrank import limits
from reelrank.functions.fields import fingerprint
from reelrank.operators.skew import hash_bucket, materialize_if_large, salted_join

_PROBE_COLUMNS = ("embedding", "k", "as_of", "measure")


class Index(Protocol):
    """Interface for indexes that return candidate matches for probes."""

    def matches(self, probes: DataFrame) -> DataFrame:
        """Return unordered rows of ``probe``, ``k``, ``item``, ``cost``, ``l2_sq`` and ``cosine``."""


def rank_top_k(matches: DataFrame, *partition_cols: Column) -> DataFrame:
    """Return the top ``k`` matches per probe and ``partition_cols``, with their ``rank``."""
    window = Window.partitionBy("probe", *partition_cols).orderBy("cost", "item")
    ranked = matches.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= col("k"))


def tree_reduce_matches(matches: DataFrame, num_lists: int) -> DataFrame:
    """Tree-reduce each probe's ``num_lists`` top-k lists until one task can merge the rest."""
    fan_in = max(2, limits.LISTS_PER_MERGE.of(matches))
    while num_lists > fan_in:
        num_lists = -(-num_lists // fan_in)
        matches = rank_top_k(matches, hash_bucket(num_lists, "item")).drop("rank")
    return matches


def search_top_k(probes: DataFrame, index: Index) -> DataFrame:
    """Return each probe's top ``k`` matches, ranked from 1 by ascending cost and then item."""
    return rank_top_k(index.matches(probes)).drop("k", "cost")


def find_nearest_videos(queries: DataFrame, index: Index) -> DataFrame:
    """Join each query, a row with a valid ``embedding`` and a ``k``, to its k nearest videos.

    Those two columns are replaced by ``rank``, ``video_id``, ``l2_sq`` and ``cosine``. Identical
    queries are deduplicated before the search. A query with ``as_of`` only matches items whose
    ``since`` is earlier, and a query with a ``measure`` is searched using that metric kind.
    """
    queries = queries.withColumn("k", col("k").cast("bigint"))
    probe_cols = [column for column in _PROBE_COLUMNS if column in queries.columns]
    keyed = queries.withColumn("probe", fingerprint(*probe_cols))
    hits = search_top_k(keyed.select("probe", *probe_cols).distinct(), index)
    joined = salted_join(keyed.drop(*probe_cols), hits, "probe")
    return materialize_if_large(
        joined.drop("probe").withColumnRenamed("item", "video_id")
    )
