"""Broadcast and tiling strategies that distribute bounded probe and item blocks across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import limits
from reelrank.operators import skew
from reelrank.operators.skew import explode_buckets, hash_bucket, count_task_slots
from reelrank.sources.scratch import materialize

# Reduces a non-empty block of probes and a non-empty block of items to a few rows per probe.
# When run on a tile, it may return None for an empty result.
Kernel = Callable[[pa.Table, pa.Table], pa.Table | None]

# Processes one probe block against all of a task's item blocks, yielding results incrementally.
StreamingKernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]

# Below this many probes, replicating a shard to another task costs more than it saves.
_MIN_PROBES_PER_TILE = 2000

# Assumed input split size, used only to estimate the number of tasks.
_SPLIT_BYTES = 64 * 2**20

# Rows a scan buffers before searching. A larger buffer would use more memory for little speedup.
_SCAN_ROWS = 2**14

# Up to this many probes are collected directly, which avoids counting both sides first.
_SMALL_PROBE_LIMIT = 4096

# Size in bytes of a vector's id and other columns, and of one match.
_ROW_OVERHEAD_BYTES = 48


class Scan(NamedTuple):
    """The output ``rows`` of a scan and the estimated number of ``tasks`` per probe."""

    rows: DataFrame
    tasks: int


def rows_per_tile(df: DataFrame, dimension: int) -> int:
    """Return how many vectors per side a task holds in memory at a time."""
    return max(1, limits.TILE_VALUES.of(df) // dimension)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about ``target_rows`` rows."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if count:
        yield pa.Table.from_batches(buffer)


def _vector_bytes(dimension: int) -> int:
    return 4 * dimension + _ROW_OVERHEAD_BYTES


def _collect_if_small(probes: DataFrame, dimension: int) -> pa.Table | None:
    """Collect the probes if they fit the row limit and one broadcast block, else return None."""
    max_bytes = limits.BROADCAST_BYTES.of(probes)
    max_rows = min(_SMALL_PROBE_LIMIT, max_bytes // _vector_bytes(dimension))
    head = probes.limit(max_rows + 1).toArrow()
    match_count = head["k"].to_numpy().sum() if "k" in probes.columns else 0
    size_bytes = (
        len(head) * _vector_bytes(dimension) + match_count * _ROW_OVERHEAD_BYTES
    )
    return head if len(head) <= max_rows and size_bytes <= max_bytes else None


def _workload_aggregates(probes: DataFrame, items: int) -> tuple[Column, Column]:
    """Build aggregates for the probe ``count`` and total ``matches``, up to ``items`` per probe."""
    matches_per_probe = least("k", lit(items)) if "k" in probes.columns else lit(0)
    return F.count("*").alias("count"), F.sum(matches_per_probe).alias("matches")


def _apply_kernel_per_block(
    kernel: Kernel, probes: pa.Table, blocks: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    return (kernel(probes, items) for items in blocks)


def _apply_with_swapped_sides(
    sweep: StreamingKernel, items: pa.Table, blocks: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    return (result for probes in blocks for result in sweep(probes, [items]))


def _broadcast_scan(
    small_table: pa.Table,
    large_df: DataFrame,
    sweep: StreamingKernel,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Broadcast ``small_table`` and run ``sweep`` on the blocks of each ``large_df`` partition."""
    # Probes with similar k are cheapest to search together.
    small_table = (
        small_table.sort_by("k") if "k" in small_table.column_names else small_table
    )
    broadcast = large_df.sparkSession.sparkContext.broadcast(small_table)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in sweep(
            broadcast.value, _coalesce_batches(batches, min(block_rows, _SCAN_ROWS))
        ):
            yield from result.to_batches()

    return (large_df if len(small_table) else large_df.limit(0)).mapInArrow(
        scan_partition, schema
    )


def _map_tiles(
    probes: DataFrame,
    items: DataFrame,
    num_tiles: int,
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Run ``kernel`` on the probes and items of each ``tile``, numbered 0 to ``num_tiles - 1``.

    Each tile gets its own task, since its cost is driven by computation rather than data size.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_tile(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
        result = (
            kernel(probe_block, item_block)
            if len(probe_block) and len(item_block)
            else None
        )
        return (
            arrow_schema.empty_table() if result is None else result.cast(arrow_schema)
        )

    left, right = (
        df.repartitionById(num_tiles, "tile").groupBy("tile") for df in (probes, items)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)


def scan_all(
    probes: DataFrame,
    items: DataFrame,
    count_items: Callable[[], int],
    dimension: int,
    kernel: Kernel,
    schema: StructType,
    sweep: StreamingKernel | None = None,
) -> Scan:
    """Run ``kernel`` over blocks that cover every probe-item pair exactly once.

    The strategy depends on the size of both sides. By default, probes are broadcast in blocks of
    bounded size and items are scanned in place. Items are broadcast instead only if they are the
    smaller side and fit one block. If the probes need too many blocks, both sides are
    hash-partitioned into tiles by ``probe`` and ``item``, so duplicate vectors cannot cause skew.
    If given, ``sweep`` replaces the kernel in the broadcast strategies.
    """
    sweep = sweep or partial(_apply_kernel_per_block, kernel)
    block_rows = rows_per_tile(items, dimension)
    is_materialized = not skew.is_small(probes)
    probes = materialize(probes) if is_materialized else probes
    num_tasks = (
        count_task_slots(items) + skew.estimate_input_bytes(items) // _SPLIT_BYTES
    )
    if (small_table := _collect_if_small(probes, dimension)) is not None:
        return Scan(
            _broadcast_scan(small_table, skew.spread(items), sweep, schema, block_rows),
            num_tasks,
        )

    probes = probes if is_materialized else materialize(probes)
    max_bytes = limits.BROADCAST_BYTES.of(probes)
    item_count = count_items()
    probe_count, match_count = probes.agg(
        *_workload_aggregates(probes, item_count)
    ).first()
    probe_bytes = (
        probe_count * _vector_bytes(dimension) + match_count * _ROW_OVERHEAD_BYTES
    )
    if item_count * _vector_bytes(dimension) <= min(probe_bytes, max_bytes):
        small_table, probes = items.toArrow(), skew.spread(probes)
        return Scan(
            _broadcast_scan(
                small_table,
                probes,
                partial(_apply_with_swapped_sides, sweep),
                schema,
                block_rows,
            ),
            1,
        )
    if probe_bytes <= max_bytes * limits.BROADCAST_BLOCKS.of(probes):
        num_blocks, items = math.ceil(probe_bytes / max_bytes), skew.spread(items)
        blocks = (
            probes.where(hash_bucket(num_blocks, "probe") == n).toArrow()
            for n in range(num_blocks)
        )
        scans = (
            _broadcast_scan(block, items, sweep, schema, block_rows) for block in blocks
        )
        return Scan(reduce(DataFrame.union, scans), num_tasks)

    item_blocks = math.ceil(item_count / block_rows)
    min_probe_blocks = max(
        probe_count / block_rows, match_count / limits.TILE_MATCHES.of(probes)
    )
    probe_blocks = math.ceil(
        max(min_probe_blocks, count_task_slots(probes) / item_blocks)
    )
    tile = col("probe_block") * item_blocks + col("item_block")

    def assign_tiles(
        df: DataFrame, probe_block: Column, item_block: Column
    ) -> DataFrame:
        with_blocks = df.select(
            "*", probe_block.alias("probe_block"), item_block.alias("item_block")
        )
        return with_blocks.select(*df.columns, tile.alias("tile"))

    result = _map_tiles(
        assign_tiles(
            probes, hash_bucket(probe_blocks, "probe"), explode_buckets(item_blocks)
        ),
        assign_tiles(
            items, explode_buckets(probe_blocks), hash_bucket(item_blocks, "item")
        ),
        probe_blocks * item_blocks,
        kernel,
        schema,
    )
    return Scan(result, item_blocks)


def scan_shards(
    probes: DataFrame,
    assignments: DataFrame,
    read_shards: Callable[[np.ndarray], DataFrame],
    block_rows: int,
    kernel: Kernel,
    schema: StructType,
) -> Scan:
    """Run ``kernel`` on each item ``shard`` and its assigned probes, ``block_rows`` at a time.

    ``assignments`` holds only the ``shard`` and ``k`` of each probe-to-shard assignment, and
    ``read_shards`` loads the shards that have any. A hot shard is replicated to as many tiles as
    its probes and their matches require.
    """
    # Safe to collect: at most one row per task, and the driver already tracks every task.
    shard_stats = (
        assignments.groupBy("shard")
        .agg(*_workload_aggregates(assignments, block_rows))
        .toArrow()
    )
    probe_counts = shard_stats["count"].to_numpy()
    probes_per_tile = min(
        block_rows,
        max(_MIN_PROBES_PER_TILE, probe_counts.sum() / count_task_slots(probes)),
    )
    tiles_for_matches = shard_stats["matches"].to_numpy() / limits.TILE_MATCHES.of(
        probes
    )
    tile_counts = np.ceil(
        np.maximum(probe_counts / probes_per_tile, tiles_for_matches)
    ).astype(np.int32)
    tile_offsets = (tile_counts.cumsum() - tile_counts).astype(np.int32)
    plan = pa.table(
        {
            "shard": shard_stats["shard"],
            "first_tile": tile_offsets,
            "tiles": tile_counts,
        }
    )
    plan_df = F.broadcast(probes.sparkSession.createDataFrame(plan))

    def assign_tiles(df: DataFrame, replica: Column) -> DataFrame:
        with_replica = df.join(plan_df, "shard").withColumn("copy", replica)
        return with_replica.select(
            *df.columns, (col("first_tile") + col("copy")).alias("tile")
        )

    result = _map_tiles(
        assign_tiles(probes, hash_bucket(col("tiles"), "probe")),
        assign_tiles(
            read_shards(shard_stats["shard"].to_numpy()), explode_buckets(col("tiles"))
        ),
        max(1, int(tile_counts.sum())),
        kernel,
        schema,
    )
    return Scan(result, len(shard_stats))
