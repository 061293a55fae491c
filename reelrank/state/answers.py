"""Serve batches of requests, most of which are repeats, from cached candidate pools.

A request's pool depends only on its embedding, the pool size and the catalog embeddings, which are
immutable once stored. Pools are therefore cached with the catalog version they were computed from.
When a request repeats, only videos added since that version are searched. Popularity does not
affect a pool and is looked up again for every response.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from reelrank.operators import ranking
from reelrank.operators.encoders import Encoder, encode_requests_once
from reelrank.operators.skew import materialize_if_large
from reelrank.search.neighbours import rank_top_k
from reelrank.sources import schemas
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Commit, Table
from reelrank.state import catalog
from reelrank.state.aggregates import Aggregate

_VERSION_COLUMN = "catalog_version"


def _get_latest_pools(pools: DataFrame) -> DataFrame:
    latest_version = F.max(_VERSION_COLUMN).over(Window.partitionBy("probe"))
    return (
        pools.withColumn("newest", latest_version)
        .filter(f"{_VERSION_COLUMN} = newest")
        .drop("newest")
    )


# probe is a hash of the request's embedding and k; probe_key is its high 64 bits.
REQUEST_POOLS = Aggregate(
    "request_pools",
    "probe STRUCT<high: BIGINT, low: BIGINT>, k BIGINT, item BIGINT, cost DOUBLE, l2_sq DOUBLE,"
    f" cosine DOUBLE, probe_key BIGINT, {_VERSION_COLUMN} BIGINT",
    key="probe_key",
    combine=_get_latest_pools,
)
RECOMMENDATIONS = Table(
    "answers",
    f"query_id BIGINT, rank INT, {schemas.VIDEO_DETAILS}, l2_sq DOUBLE, final_score DOUBLE,"
    " state_version BIGINT",
)
UNANSWERED_REQUESTS = Table("unanswered_requests", "query_id BIGINT, reason STRING")


def _with_probe_key(df: DataFrame) -> DataFrame:
    return df.withColumn("probe_key", col("probe.high"))


@dataclass(frozen=True)
class _PoolCachingIndex:
    """An exact index over the stored catalog that caches its search results in ``commit``."""

    commit: Commit
    encoder: Encoder

    def matches(self, probes: DataFrame) -> DataFrame:
        """Return the top ``k`` videos per probe, searching only what the cache does not cover."""
        snapshot = self.commit.base
        versions = catalog.get_catalog_versions(snapshot)
        if snapshot.batches(REQUEST_POOLS):
            cached_pools = REQUEST_POOLS.read_for(
                snapshot, _with_probe_key(probes)
            ).join(probes, "probe", "left_semi")
            cached_pools = materialize_if_large(
                cached_pools.filter(col(_VERSION_COLUMN) >= versions.start)
            )
            match_dfs = self._catch_up(probes, cached_pools, versions[-1])
            pools = cached_pools.filter(col(_VERSION_COLUMN) == versions[-1])
        else:
            match_dfs = [
                catalog.build_catalog_index(snapshot, self.encoder).matches(probes)
            ]
            pools = snapshot.read(REQUEST_POOLS)
        if match_dfs:
            new_pools = rank_top_k(reduce(DataFrame.unionByName, match_dfs))
            new_pools = _with_probe_key(new_pools).withColumn(
                _VERSION_COLUMN, lit(versions[-1])
            )
            pools = pools.unionByName(REQUEST_POOLS.add(self.commit, new_pools))
        return pools.drop("probe_key", _VERSION_COLUMN)

    def _catch_up(
        self, probes: DataFrame, cached_pools: DataFrame, current_version: int
    ) -> list[DataFrame]:
        """Return candidate matches for every probe whose cached pool is missing or stale.

        Probes are bucketed by cache age in powers of two, with one search per bucket.
        """
        age_bucket = length(F.bin(current_version - col(_VERSION_COLUMN)))
        versioned_probes = probes.join(
            cached_pools.select("probe", _VERSION_COLUMN).distinct(), "probe", "left"
        )
        is_stale = ~col(_VERSION_COLUMN).eqNullSafe(current_version)
        stale_probes = materialize(
            versioned_probes.filter(is_stale).withColumn("age", age_bucket)
        )
        match_dfs = []
        for bucket, min_version in (
            stale_probes.groupBy("age").agg(F.min(_VERSION_COLUMN)).collect()
        ):
            bucket_probes = stale_probes.filter(col("age").eqNullSafe(bucket)).select(
                *probes.columns
            )
            index = catalog.build_catalog_index(
                self.commit.base, self.encoder, since=min_version
            )
            matches = index.matches(bucket_probes)
            if min_version is not None:
                cached_matches = cached_pools.filter(
                    is_stale & (age_bucket == bucket)
                ).select(*matches.columns)
                matches = matches.union(cached_matches).distinct()
            match_dfs.append(matches)
        return match_dfs


def record_answers(commit: Commit, requests: DataFrame, encoder: Encoder) -> None:
    """Store recommendations for ``requests`` with their state version, and log skipped requests."""
    encoded_requests = encode_requests_once(requests, encoder)
    index = _PoolCachingIndex(commit, encoder)
    recommendations = catalog.recommend_for_requests(
        commit.base, encoded_requests, encoder, index=index
    )
    commit.append_all(
        {
            RECOMMENDATIONS: recommendations.withColumn(
                "state_version", lit(commit.base.version)
            ),
            UNANSWERED_REQUESTS: ranking.select_skipped_requests(
                encoded_requests, encoder.dimension
            ),
        }
    )
