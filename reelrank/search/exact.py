"""Exact (brute-force) search that compares every probe with every item."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelrank import defaults
from reelrank.functions.vectors import is_valid_vector
from reelrank.search.kernel import best_matches, sweep_best
from reelrank.search.metrics import L2, Metric
from reelrank.search.neighbours import tree_reduce_matches
from reelrank.search.tiles import scan_all


def match_schema(probes: DataFrame, items: DataFrame) -> StructType:
    """Return the schema of the matches produced by an index."""
    probe_type = dict(probes.dtypes)["probe"]
    item_type = dict(items.dtypes)["item"]
    return StructType.fromDDL(
        f"probe {probe_type}, k BIGINT, item {item_type}, cost DOUBLE, l2_sq DOUBLE, cosine DOUBLE"
    )


@dataclass(frozen=True)
class ExactIndex:
    """Brute-force index over ``items``: rows with a unique ``item`` and a valid ``embedding``.

    The cost is O(probes * items), which suits batches of requests against a catalog. If both
    sides are very large, see :class:`reelrank.search.cells.CellIndex`. When ``items`` is filtered
    from ``source``, the source is counted instead, which avoids reading the embeddings.
    """

    items: DataFrame
    metric: Metric = L2
    dimension: int = defaults.DIMENSION
    source: DataFrame | None = None

    @classmethod
    def of_videos(
        cls, videos: DataFrame, metric: Metric = L2, dimension: int = defaults.DIMENSION
    ) -> ExactIndex:
        """Build an index of the videos that have a valid embedding."""
        valid_videos = videos.filter(is_valid_vector("embedding", dimension))
        items = valid_videos.select(col("video_id").alias("item"), "embedding")
        return cls(items, metric, dimension, videos)

    def size(self) -> int:
        """Return an upper bound on the number of items."""
        return (self.items if self.source is None else self.source).count()

    def matches(self, probes: DataFrame) -> DataFrame:
        """Return a few candidate lists that together contain each probe's top ``k`` matches.

        ``probes`` must have ``probe``, ``embedding`` and ``k`` columns.
        """
        kernel = partial(best_matches, metric=self.metric)
        schema = match_schema(probes, self.items)
        sweep = partial(sweep_best, metric=self.metric)
        scan = scan_all(
            probes, self.items, self.size, self.dimension, kernel, schema, sweep
        )
        return tree_reduce_matches(*scan)
