"""Detect near-duplicate videos by embedding, as pairs or as connected components.

Identical vectors are first deduplicated to one representative (the *original*). Random-hyperplane
locality-sensitive hashing (LSH) then assigns each original to one bucket per hash table, and only
vectors that share a bucket are compared. Buckets too large for one task are split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from reelrank import defaults, limits
from reelrank.functions.fields import fingerprint
from reelrank.functions.matrices import to_matrix, to_vectors, normalize_rows
from reelrank.functions.vectors import cosine
from reelrank.operators import skew
from reelrank.operators.admission import filter_nonzero_embeddings
from reelrank.operators.graphs import find_connected_components, merge_labels
from reelrank.search.kernel import iter_chunk_grid
from reelrank.search.metrics import meets_cosine_threshold
from reelrank.sources.scratch import materialize

MIN_COSINE = 0.98

# False-negative rate for a pair exactly at the threshold. More similar pairs are missed less often.
_MISS_RATE = 0.003
_MIN_BITS = 4

_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def _buckets(
    num_vectors: int, bucket_size: int, min_cosine: float, dimension: int
) -> Column:
    """Return each vector's bucket IDs, one per hash table, ascending; sized for ``num_vectors``."""
    # Real embeddings are heavily skewed, so target an average bucket size well below the limit.
    num_bits = max(_MIN_BITS, (8 * num_vectors // bucket_size).bit_length())
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
    num_tables = math.ceil(
        math.log(_MISS_RATE) / math.log(max(1 - collision_prob, _MISS_RATE))
    )
    hyperplanes = np.random.default_rng(0).normal(
        size=(dimension, num_tables * num_bits)
    )

    @arrow_udf("array<bigint>")
    def hash_to_buckets(embedding: pa.Array) -> pa.Array:
        sign_bits = (to_matrix(embedding) @ hyperplanes > 0).reshape(
            len(embedding), num_tables, num_bits
        )
        return to_vectors(
            sign_bits @ (1 << np.arange(num_bits)) + (np.arange(num_tables) << num_bits)
        )

    return hash_to_buckets("embedding")


def _find_tile_edges(
    tile: pa.Table,
    min_cosine: float,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[_Edges]:
    """Yield row indices and cosines of matching pairs within a tile's block, or across its two.

    ``pair_filter`` takes a column vector and a row vector of row indices and returns a mask of
    the pairs to consider.
    """
    vectors = to_matrix(tile["embedding"])
    block_ids = tile["block"].to_numpy()
    unit_vectors = normalize_rows(vectors)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_indices = np.flatnonzero(block_ids == low)
    right_indices = np.flatnonzero(block_ids == high)
    for rows, columns in iter_chunk_grid(len(left_indices), len(right_indices)):
        left = left_indices[rows]
        right = right_indices[columns]
        mask = pair_filter(left[:, None], right) & (
            (left[:, None] < right) | (low != high)
        )
        right = right[mask.any(axis=0)]
        mask = mask[:, mask.any(axis=0)]
        if len(right):
            cosines = unit_vectors[left] @ unit_vectors[right].T
            is_edge = mask & meets_cosine_threshold(
                cosines, vectors[left], vectors[right], min_cosine
            )
            row, column = np.divmod(np.flatnonzero(is_edge), len(right))
            yield left[row], right[column], cosines[row, column]


def _find_new_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the tile's edges, excluding pairs that already collided in an earlier hash table."""
    buckets = to_matrix(tile["buckets"])
    nodes = tile["node"].to_numpy()
    earlier_buckets = buckets.T[buckets[0] < tile["bucket"][0].as_py()]

    def is_first_collision(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.all(
            [bucket[left] != bucket[right] for bucket in earlier_buckets], axis=0
        )

    empty_edges = np.empty(0, int), np.empty(0, int), np.empty(0)
    edge_chunks = zip(
        empty_edges, *_find_tile_edges(tile, min_cosine, is_first_collision)
    )
    left, right, cosines = map(np.concatenate, edge_chunks)
    return pa.table({"node": nodes[left], "other": nodes[right], "cosine": cosines})


def _find_spanning_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return at most one edge per vector while preserving the tile's connected components."""
    nodes = tile["node"].to_numpy()
    labels = np.arange(len(tile))
    for left, right, _ in _find_tile_edges(
        tile, min_cosine, lambda a, b: labels[a] != labels[b]
    ):
        labels[:] = merge_labels(labels, left, right)
    is_non_root = nodes != nodes[labels]
    return pa.table({"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]})


@dataclass(frozen=True)
class _LshBuckets:
    """``copies`` maps each video to its original's ``node``; ``entries`` maps nodes to buckets."""

    originals: DataFrame
    copies: DataFrame
    entries: DataFrame
    crowded: DataFrame | None
    min_cosine: float

    @classmethod
    def of(cls, videos: DataFrame, min_cosine: float, dimension: int) -> _LshBuckets:
        bucket_size = limits.BUCKET_VECTORS.of(videos)
        keyed_videos = filter_nonzero_embeddings(videos, dimension).withColumn(
            "key", fingerprint("embedding")
        )
        originals = materialize(
            keyed_videos.groupBy("key", "embedding")
            .agg(F.min("video_id").alias("node"), count("*").alias("videos"))
            .withColumn(
                "buckets", _buckets(videos.count(), bucket_size, min_cosine, dimension)
            )
        )
        copies = skew.salted_join(
            keyed_videos.select("key", "video_id"),
            originals.select("key", "node"),
            "key",
        ).drop("key")
        entries = originals.drop("key", "videos").withColumn(
            "bucket", explode("buckets")
        )
        oversized_buckets = skew.find_large_keys(entries, ["bucket"], bucket_size)
        blocks = skew.with_salt_counts(entries, oversized_buckets).withColumn(
            "block", skew.hash_bucket(col(skew.NUM_SALTS_COLUMN), "node", "bucket")
        )
        return cls(originals, copies, blocks, oversized_buckets, min_cosine)

    def compare(
        self,
        entries: DataFrame,
        partner: Column,
        kernel: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each ``block`` in a bucket paired with each ``partner`` block."""
        tiles = entries.withColumn("partner", partner).select(
            "node",
            "embedding",
            "buckets",
            "bucket",
            "block",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        keys = ["bucket", "low", "high"]
        min_cosine = self.min_cosine
        grouped_tiles = tiles.repartition(
            skew.choose_shuffle_partitions(tiles), *keys
        ).groupBy(*keys)
        # Sort by node ID so that the edges are deterministic across task retries.
        return grouped_tiles.applyInArrow(
            lambda tile: kernel(tile.sort_by("node"), min_cosine), schema
        )

    def connect(self, entries: DataFrame, partner: Column) -> DataFrame:
        """Return spanning edges that preserve the connected components of the compared blocks."""
        return self.compare(
            entries, partner, _find_spanning_edges, "node BIGINT, other BIGINT"
        )


def find_near_duplicate_pairs(
    videos: DataFrame,
    min_cosine: float = MIN_COSINE,
    dimension: int = defaults.DIMENSION,
) -> DataFrame:
    """Return pairs with ``video_id`` < ``other_video_id`` and ``cosine`` >= ``min_cosine``.

    There are no false positives, and identical vectors are never missed. The output is quadratic
    in the size of a duplicate group; use :func:`find_duplicate_groups` to avoid this.
    """
    lsh = _LshBuckets.of(videos, min_cosine, dimension)
    all_blocks = skew.explode_buckets(col(skew.NUM_SALTS_COLUMN))
    edges = lsh.compare(
        lsh.entries,
        all_blocks,
        _find_new_edges,
        "node BIGINT, other BIGINT, cosine DOUBLE",
    )
    self_edges = lsh.originals.filter(col("videos") > 1).select(
        "node",
        col("node").alias("other"),
        cosine("embedding", "embedding").alias("cosine"),
    )
    copies = skew.materialize_if_large(lsh.copies)
    left_videos = materialize(skew.salted_join(copies, edges.union(self_edges), "node"))
    right_videos = copies.select(
        col("node").alias("other"), col("video_id").alias("partner")
    )
    # Each row of a large group fans out to the whole group, so use a lower skew threshold.
    skewed_keys = skew.find_large_keys(
        left_videos, ["other"], math.isqrt(limits.ROWS_PER_KEY.of(videos))
    )
    pairs = skew.fan_out_join(left_videos, right_videos, "other", skewed_keys)
    is_canonical_pair = (col("node") != col("other")) | (
        col("video_id") < col("partner")
    )
    return pairs.filter(is_canonical_pair).select(
        least("video_id", "partner").alias("video_id"),
        greatest("video_id", "partner").alias("other_video_id"),
        "cosine",
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = skew.salted_join(df, groups, "node", "left")
    return labelled.withColumn("group", coalesce("group", "node"))


def _find_cross_block_edges(lsh: _LshBuckets, groups: DataFrame) -> DataFrame:
    """Compare blocks of oversized buckets, skipping pairs within a bucket's largest known group.

    This keeps the cost linear for a bucket dominated by a single group of near-duplicates.
    """
    block_size = limits.BUCKET_VECTORS.of(groups)
    entries = materialize(
        _with_group(lsh.entries.filter(col(skew.NUM_SALTS_COLUMN) > 1), groups)
    )
    group_size = col("count")
    block_counts = (
        entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("group", struct(group_size, "group")).alias("largest"),
            ceil((F.sum(group_size) - F.max(group_size)) / block_size)
            .cast("int")
            .alias("outer"),
            ceil(F.max(group_size) / block_size).cast("int").alias("inner"),
        )
    )
    num_outer = col("outer")
    num_inner = col("inner")
    in_largest_group = col("group") == col("largest")
    block_id = when(in_largest_group, num_outer + skew.hash_bucket(num_inner, "node"))
    blocks = skew.salted_join(
        entries.drop(skew.NUM_SALTS_COLUMN),
        block_counts.filter(num_outer > 0),
        "bucket",
    )
    blocks = blocks.withColumn(
        "block", block_id.otherwise(skew.hash_bucket(num_outer, "node"))
    )
    return lsh.connect(
        blocks,
        skew.explode_buckets(
            when(in_largest_group, num_outer).otherwise(num_outer + num_inner)
        ),
    )


def find_duplicate_groups(
    videos: DataFrame,
    min_cosine: float = MIN_COSINE,
    dimension: int = defaults.DIMENSION,
) -> DataFrame:
    """Label each video with the minimum video ID and size of its near-duplicate component."""
    lsh = _LshBuckets.of(videos, min_cosine, dimension)
    groups = find_connected_components(lsh.connect(lsh.entries, col("block")))
    if lsh.crowded is not None:
        known_edges = groups.withColumnRenamed("group", "other")
        groups = find_connected_components(
            known_edges.union(_find_cross_block_edges(lsh, groups))
        )
    members = materialize(_with_group(lsh.copies, groups))
    group_stats = members.groupBy("group").agg(
        F.min("video_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew.salted_join(members, group_stats, "group").select(
        "video_id", "group_id", "group_size"
    )
