"""Incrementally updated HyperLogLog sketches of each video's distinct viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from reelrank.sources.store import Commit, Snapshot
from reelrank.state.aggregates import Aggregate


def _union_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("video_id").agg(hll_union_agg("sketch").alias("sketch"))


VIEWER_SKETCHES = Aggregate(
    "viewer_sketches",
    "video_id BIGINT, sketch BINARY",
    key="video_id",
    combine=_union_sketches,
)

# 2^14 registers give a standard error under 1% and use at most 16 kB per video.
_HLL_LG_CONFIG_K = 14


def add_viewers(commit: Commit, watches: DataFrame) -> None:
    """Merge the users in ``watches`` into the sketches of the videos they watched.

    Adding a viewer is idempotent, so late and duplicate rows need no special handling.
    """
    sketches = (
        watches.filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    VIEWER_SKETCHES.add(commit, sketches)


def estimate_viewers(snapshot: Snapshot) -> DataFrame:
    """Return the approximate number of distinct ``viewers`` per video."""
    viewers = hll_sketch_estimate("sketch").alias("viewers")
    return snapshot.read(VIEWER_SKETCHES).select("video_id", viewers)
