"""Look up a small set of integer keys in a large Parquet table without a full scan.

Parquet stores min/max statistics for every page. If a table is written sorted by its key, a range
filter on that key lets the reader skip all files and pages outside the ranges.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from reelrank.operators.skew import estimate_input_bytes, is_small, spread

# Writer options for lookup tables. Each key reads a full page, so use a tenth of the default size.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

# Above this many keys few pages could be skipped, so the keys are not collected to the driver.
_MAX_KEYS = 100_000

# Planning one range costs about as much as reading this many bytes, so larger tables get more.
_BYTES_PER_RANGE = 2**20
_MIN_RANGES, _MAX_RANGES = 32, 4096

# Maximum ranges per scan, so that the filter stays within the codegen method size limit.
_RANGES_PER_SCAN = 128


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort each partition by ``key`` for writing, range-partitioning large inputs first."""
    partitioned = spread(df) if is_small(df) else df.repartitionByRange(key)
    return partitioned.sortWithinPartitions(key)


def _covering_ranges(keys: np.ndarray, max_ranges: int) -> np.ndarray:
    """Cover sorted keys with up to ``max_ranges`` (low, high) ranges, split at the widest gaps."""
    gaps = np.diff(keys).view(np.uint64)
    widest_indices = np.argsort(gaps)[1 - max_ranges :]
    split_points = np.sort(widest_indices[gaps[widest_indices] > 1])
    return np.column_stack(
        [keys[np.append(0, split_points + 1)], keys[np.append(split_points, -1)]]
    )


def _build_range_predicate(key: str, ranges: np.ndarray) -> str:
    """Build a SQL predicate, nested as a binary search, for ``key`` in any of the sorted ranges."""

    def exclude_gaps(ranges: np.ndarray) -> str:
        if len(ranges) == 1:
            return "true"
        lower, upper = np.array_split(ranges, 2)
        below_gap = f"{key} <= {lower[-1, 1]}L"
        above_gap = f"{key} >= {upper[0, 0]}L"
        return f"({below_gap} AND {exclude_gaps(lower)} OR {above_gap} AND {exclude_gaps(upper)})"

    return f"{key} >= {ranges[0, 0]}L AND {key} <= {ranges[-1, 1]}L AND {exclude_gaps(ranges)}"


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` occurs in ``keys_df``, sorted table or not.

    The range filter only reduces I/O; a semi join determines the result.
    """
    keys = keys_df.select(key).dropna().distinct()
    if (
        not is_small(table)
        and len(collected_keys := keys.limit(_MAX_KEYS + 1).toArrow()) <= _MAX_KEYS
    ):
        if not len(collected_keys):
            return table.limit(0)
        max_ranges = min(
            max(_MIN_RANGES, estimate_input_bytes(table) // _BYTES_PER_RANGE),
            _MAX_RANGES,
        )
        ranges = _covering_ranges(
            np.sort(collected_keys[key].to_numpy().astype(np.int64)), max_ranges
        )
        range_batches = np.array_split(ranges, -(-len(ranges) // _RANGES_PER_SCAN))
        table = reduce(
            DataFrame.union,
            [
                table.filter(_build_range_predicate(key, batch))
                for batch in range_batches
            ],
        )
        keys = table.sparkSession.createDataFrame(collected_keys)
    return table.join(keys, key, "left_semi").select(*table.columns)
