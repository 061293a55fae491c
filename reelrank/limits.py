"""Size limits that control how work is partitioned across tasks. They never drop rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A limit with a default value that can be overridden by the Spark config ``key``."""

    key: str
    default: int

    def of(self, source: DataFrame | SparkSession) -> int:
        """Return the effective limit for a session, or for a DataFrame's session."""
        session = source.sparkSession if isinstance(source, DataFrame) else source
        return int(session.conf.get(self.key, str(self.default)))


# Inputs up to this size cannot overload a task, so hot key detection is skipped for them.
SMALL_INPUT_BYTES = ConfigLimit("spark.reelrank.smallInputBytes", 16 * 2**20)

# On-disk bytes of narrow rows that one task sorts or groups. The in-memory size is much larger.
GROUPED_BYTES = ConfigLimit("spark.reelrank.groupedBytes", 8 * 2**20)

# A key with more rows than this is split across several tasks.
ROWS_PER_KEY = ConfigLimit("spark.reelrank.rowsPerKey", 100_000)

# User-video pairs per task. The pairs share a single copy of each video's vector.
PAIRS_PER_TILE = ConfigLimit("spark.reelrank.pairsPerTile", 2**22)

# Memory for per-user running sums in one task: 786,432 users with 64-dimensional vectors.
TILE_SUM_BYTES = ConfigLimit("spark.reelrank.tileSumBytes", 384 * 2**20)

# Size of one broadcast block in a vector search: its vectors plus the matches a task keeps for them.
BROADCAST_BYTES = ConfigLimit("spark.reelrank.broadcastBytes", 32 * 2**20)

# Each block costs a scan of the other side. With more blocks than this, both sides are tiled.
BROADCAST_BLOCKS = ConfigLimit("spark.reelrank.broadcastBlocks", 16)

# Vector elements from one side that a task holds in memory: 131,072 vectors of 64 dimensions.
TILE_VALUES = ConfigLimit("spark.reelrank.tileValues", 2**23)

# Matches that a task finds per probe tile. All are buffered until the tile is finished.
TILE_MATCHES = ConfigLimit("spark.reelrank.tileMatches", 2**20)

# Partial match lists for a single query that are merged in one task.
LISTS_PER_MERGE = ConfigLimit("spark.reelrank.listsPerMerge", 256)

# Vectors compared pairwise in one task during duplicate detection.
BUCKET_VECTORS = ConfigLimit("spark.reelrank.bucketVectors", 4096)

# Minimum average number of vectors per cell of an approximate index.
CELL_VECTORS = ConfigLimit("spark.reelrank.cellVectors", 64)

# Co-views (one viewer watching two videos) that a task counts at a time for audience similarity.
CO_VIEWS_PER_TASK = ConfigLimit("spark.reelrank.coViewsPerTask", 2_000_000)

# Graph edges that one task merges into connected components at a time.
EDGES_PER_TASK = ConfigLimit("spark.reelrank.linksPerTask", 1_000_000)

# Number of appended batches between checks of whether compacting a table is worthwhile.
COMPACTION_BATCHES = ConfigLimit("spark.reelrank.foldBatches", 16)

# Cost of listing and opening one batch's files, expressed as an equivalent number of bytes read.
BATCH_OPEN_BYTES = ConfigLimit("spark.reelrank.batchOpenBytes", 4 * 2**20)
