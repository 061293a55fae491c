"""Graph algorithms built on joins and aggregations: PageRank and connected components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    size,
    xxhash64,
)

from reelrank import limits
from reelrank.operators import skew
from reelrank.operators.user_tiles import TILE, UserTiles
from reelrank.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_EDGE_COLUMNS = ("user_id", "video_id")


@dataclass(frozen=True)
class _AdjacencyLists:
    """Outgoing edges of one side of a bipartite graph, as adjacency lists of bounded length."""

    lists: DataFrame
    keys: list[str]
    hubs: DataFrame | None

    @classmethod
    def of(cls, links: DataFrame, source_col: str, target_col: str) -> _AdjacencyLists:
        edges = links.select(
            col(source_col).alias("node"), col(target_col).alias("target")
        )
        hubs = skew.find_hot_keys(edges, ["node"])
        salt = skew.hash_bucket(col(skew.NUM_SALTS_COLUMN), "target").alias("part")
        adjacency = (
            skew.with_salt_counts(edges, hubs)
            .groupBy("node", salt)
            .agg(collect_list("target").alias("targets"))
            .withColumn(
                "degree", F.sum(size("targets")).over(Window.partitionBy("node"))
            )
        )
        # Persist the lists partitioned by their join key so that no iteration reshuffles them.
        join_keys = ["node"] if hubs is None else ["node", "part"]
        return cls(
            adjacency.repartition(
                skew.choose_shuffle_partitions(links), *join_keys
            ).persist(),
            join_keys,
            hubs,
        )

    def degrees(self) -> DataFrame:
        return self.lists.select("node", "degree").distinct()

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """Split each node's score evenly over its edges and sum them per target as ``received``."""
        if self.hubs is not None:
            salts = skew.explode_buckets(col(skew.NUM_SALTS_COLUMN)).alias("part")
            scores = skew.with_salt_counts(scores, self.hubs).select(
                "node", "score", salts
            )
        return (
            self.lists.join(scores.hint("shuffle_hash"), self.keys)
            .selectExpr("score / degree AS share", "targets")
            .selectExpr("share", "explode(targets) AS node")
            .groupBy("node")
            .agg(F.sum("share").alias("received"))
        )


def _pack_tile_edges(links: pa.Table) -> pa.Table:
    """Pack a tile's edges into one row, encoding each id as its index in the tile's sorted ids."""
    endpoints = {}
    for name in _EDGE_COLUMNS:
        encoded_ids = links[name].combine_chunks().dictionary_encode()
        indices = (pc.rank(encoded_ids.dictionary).to_numpy() - 1).astype(np.int32)
        endpoints[name] = indices[encoded_ids.indices.to_numpy()]
    packed = {name: [indices.tobytes()] for name, indices in endpoints.items()}
    return pa.table(
        {
            TILE: links[TILE][:1],
            "users": [int(endpoints["user_id"].max()) + 1],
            **packed,
        }
    )


def _propagate_through_users(
    packed_edges: DataFrame,
    scores: DataFrame,
    tiles: int,
    base_score: float,
    damping: float,
) -> DataFrame:
    """Run two PageRank steps within each tile: from videos to users, then back to videos."""

    def propagate_tile(tile: pa.Table, contribs: pa.Table) -> pa.Table:
        user_idx, video_idx = (
            np.frombuffer(tile[name][0].as_py(), np.int32) for name in _EDGE_COLUMNS
        )
        contribs = contribs.sort_by("node")
        user_scores = base_score + damping * np.bincount(
            user_idx, contribs["share"].to_numpy()[video_idx]
        )
        received = np.bincount(
            video_idx, (user_scores / np.bincount(user_idx))[user_idx]
        )
        return pa.table({"node": contribs["node"], "received": received})

    video_contribs = scores.selectExpr(
        f"explode(tiles) AS {TILE}", "node", "score / viewers AS share"
    )
    cogrouped = packed_edges.groupBy(TILE).cogroup(
        video_contribs.repartitionById(tiles, TILE).groupBy(TILE)
    )
    return cogrouped.applyInArrow(
        propagate_tile, f"node {dict(scores.dtypes)['node']}, received DOUBLE"
    )


def _pagerank_by_tiles(
    links: DataFrame, tiles: UserTiles, steps: int, damping: float
) -> DataFrame:
    """Compute PageRank with users local to their tile, shuffling one score per video and tile."""
    tiled_edges = tiles.place(links)
    videos = materialize(
        tiled_edges.groupBy(TILE, col("video_id").alias("node"))
        .count()
        .groupBy("node")
        .agg(F.sum("count").alias("viewers"), collect_list(TILE).alias("tiles"))
    )
    schema = f"{TILE} INT, users BIGINT, user_id BINARY, video_id BINARY"
    packed_edges = tiled_edges.groupBy(TILE).applyInArrow(_pack_tile_edges, schema)
    packed_edges = packed_edges.repartitionById(tiles.count, TILE).persist()
    try:
        num_nodes = max(
            1, videos.count() + (packed_edges.agg(F.sum("users")).first()[0] or 0)
        )
        base_score, scores = (1 - damping) / num_nodes, videos.withColumn(
            "score", lit(1 / num_nodes)
        )
        # With an odd number of steps, the first pass propagates the users' initial scores.
        for update_params in [(1 / num_nodes, 0.0)] * (steps % 2) + [
            (base_score, damping)
        ] * (steps // 2):
            contribs = _propagate_through_users(
                packed_edges, scores, tiles.count, *update_params
            )
            new_scores = contribs.groupBy("node").agg(
                (base_score + damping * F.sum("received")).alias("score")
            )
            scores = materialize(videos.join(new_scores, "node"))
        return scores.select(col("node").alias("video_id"), "viewers", "score")
    finally:
        packed_edges.unpersist()


def compute_video_pagerank(
    links: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the undirected graph of distinct (``user_id``, ``video_id``) edges.

    Returns each video's ``viewers`` and its ``score`` after ``steps`` synchronous updates. The
    graph is bipartite, so each side depends only on the other side's previous scores, and each
    step computes only the side that the final result needs.
    """
    links = materialize(links)
    tiles = UserTiles.of(links)
    if tiles.heavy is None:
        return _pagerank_by_tiles(links, tiles, steps, damping)
    return _pagerank_by_adjacency_lists(links, steps, damping)


def _pagerank_by_adjacency_lists(
    links: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute PageRank with a shuffle per step, which can split users too large for one tile."""
    videos = _AdjacencyLists.of(links, "video_id", "user_id")
    users = _AdjacencyLists.of(links, "user_id", "video_id")
    try:
        num_nodes = max(1, videos.degrees().union(users.degrees()).count())
        sender, receiver = (users, videos) if steps % 2 else (videos, users)
        scores = sender.degrees().select("node", lit(1 / num_nodes).alias("score"))
        new_score = ((1 - damping) / num_nodes + damping * col("received")).alias(
            "score"
        )
        for step in range(steps):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
            scores = sender.pass_on(scores).select("node", new_score)
            sender, receiver = receiver, sender
        video_scores = videos.degrees().join(scores, "node")
        return materialize(video_scores.toDF("video_id", "viewers", "score"))
    finally:
        videos.lists.unpersist()
        users.lists.unpersist()


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by each edge, labelling every component by its lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        endpoint_labels = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _local_components(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    labels = merge_labels(np.arange(len(nodes)), *indices.reshape(endpoints.shape))
    return pa.table({"node": nodes, "group": nodes[labels]})


def find_connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` of a (``node``, ``other``) edge list with its component, ``group``.

    The label is one of the component's nodes. Each round contracts every node into the neighbour,
    or itself, with the lowest hash. This shrinks any graph, including long chains, by a steady
    fraction, and repeats until the remaining edges fit in one task.
    """
    links = materialize(links.filter(col("node") != col("other")).distinct())
    if links.count() <= limits.EDGES_PER_TASK.of(links):
        components = links.groupBy().applyInArrow(
            _local_components, "node BIGINT, group BIGINT"
        )
        return materialize(components)

    endpoints = array("node", "other")
    candidates = links.select(
        explode(endpoints).alias("member"), endpoints.alias("ends")
    ).select(col("member").alias("node"), explode("ends").alias("choice"))
    candidate_hash = xxhash64(lit(level), "choice")
    leaders = materialize(
        candidates.groupBy("node").agg(min_by("choice", candidate_hash).alias("leader"))
    )
    for _ in range(2):
        # Relabel one endpoint and reverse the edge, so the second pass relabels the other.
        links = skew.salted_join(links, leaders, "node").select("other", "leader")
        links = links.toDF("node", "other")
    contracted_edges = links.select(
        array_min(endpoints).alias("node"), array_max(endpoints).alias("other")
    )
    leader_components = find_connected_components(
        contracted_edges, level + 1
    ).withColumnRenamed("node", "leader")
    labelled = skew.salted_join(leaders, leader_components, "leader", "left")
    return materialize(
        labelled.select("node", coalesce("group", "leader").alias("group"))
    )
