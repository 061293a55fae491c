"""A persisted approximate nearest-neighbour index that supports reuse and incremental inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from reelrank.functions.matrices import to_matrix, to_vectors
from reelrank.operators.skew import prefilter_by_keys
from reelrank.search import cells
from reelrank.search.calibration import calibrated
from reelrank.search.cells import CELL_RANGE, LEAST_DEPTH, CellIndex
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import Metric
from reelrank.search.tiles import rows_per_tile
from reelrank.sources.store import Commit, Snapshot, Table

INDEX_CELLS = Table("index_cells", "cell INT, centre ARRAY<DOUBLE>, size BIGINT")
INDEX_VECTORS = Table(
    "index_vectors",
    f"item BIGINT, embedding ARRAY<FLOAT>, cell INT, {CELL_RANGE} INT",
    partitioned_by=(CELL_RANGE,),
)


def _assign_to_cells(
    exact_index: ExactIndex, centroids: np.ndarray, cells_per_range: int
) -> DataFrame:
    cell_range = floor(col("cell") / cells_per_range).cast("int")
    assigned_df = cells.file_in_cells(exact_index, centroids).withColumn(
        CELL_RANGE, cell_range
    )
    return assigned_df.hint("rebalance", CELL_RANGE)


def _save_cells(commit: Commit, centroids: np.ndarray, sizes: np.ndarray) -> None:
    cell_ids = np.arange(len(centroids), dtype=np.int32)
    cells_table = pa.table(
        {"cell": cell_ids, "centre": to_vectors(centroids), "size": sizes}
    )
    commit.replace(INDEX_CELLS, commit.spark.createDataFrame(cells_table).coalesce(1))


def save_index(
    commit: Commit,
    exact_index: ExactIndex,
    requests: DataFrame,
    depth: float | None = None,
) -> None:
    """Cluster the items of an exact index into cells and store them with the search metadata.

    If ``depth`` is omitted, it is calibrated for probes resembling the ``requests`` and the items.
    """
    centroids = cells.train_centres(exact_index)
    cells_per_range = (
        rows_per_tile(exact_index.items, exact_index.dimension)
        * len(centroids)
        // max(exact_index.size(), 1)
        + 1
    )
    assigned_df = commit.replace(
        INDEX_VECTORS, _assign_to_cells(exact_index, centroids, cells_per_range)
    )
    sizes = cells.cell_sizes(assigned_df, len(centroids))
    _save_cells(commit, centroids, sizes)
    index = CellIndex(
        assigned_df, centroids, sizes, exact_index.metric, depth or LEAST_DEPTH
    )
    index = index if depth else calibrated(index, assigned_df, requests)
    commit.properties["index"] = {
        "metric": exact_index.metric.kind,
        "depth": index.depth,
        "recall": index.recall,
        "cells_per_range": cells_per_range,
    }


def load_index(snapshot: Snapshot, depth: float | None = None) -> CellIndex:
    """Load the stored index, reading its vectors lazily. ``depth`` overrides the stored value."""
    settings = snapshot.properties["index"]
    cells_table = snapshot.read(INDEX_CELLS).toArrow().sort_by("cell")
    return CellIndex(
        snapshot.read(INDEX_VECTORS),
        to_matrix(cells_table["centre"]),
        cells_table["size"].to_numpy(),
        Metric(settings["metric"]),
        settings["depth"] if depth is None else depth,
        settings["cells_per_range"],
        settings["recall"] if depth is None else None,
    )


def insert_videos(commit: Commit, videos: DataFrame) -> None:
    """Add videos that are not yet indexed, assigning them to the existing centroids."""
    index = load_index(commit.base)
    indexed_videos = commit.read(INDEX_VECTORS).withColumnRenamed("item", "video_id")
    new_videos = videos.join(
        prefilter_by_keys(indexed_videos, videos, "video_id"), "video_id", "left_anti"
    )
    exact_index = ExactIndex.of_videos(new_videos, index.metric, index.dimension)
    assigned_df = commit.append(
        INDEX_VECTORS,
        _assign_to_cells(exact_index, index.centres, index.cells_per_range),
    )
    _save_cells(
        commit,
        index.centres,
        index.sizes + cells.cell_sizes(assigned_df, len(index.centres)),
    )
