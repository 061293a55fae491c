"""Skew-safe top-k, running totals and row numbers per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from reelrank.operators.skew import find_hot_keys
from reelrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_RANK = 2**31 - 1
_SLICE_COLUMN = "_slice"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Because the limit is a literal, Spark truncates each group to ``k`` rows per task before the
    shuffle (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group
    is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= min(k, MAX_RANK))


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named amount.

    ``keys`` must not be null and ``order`` must have no ties. A sum is null until the group's first
    non-null amount. If a group is too large for one task, the table is range-partitioned into
    slices that are summed in parallel, and each slice is offset by the total of the earlier ones.
    """

    def cumulative_sum(amount: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if find_hot_keys(df, keys) is None:
        return df.withColumns(
            {name: cumulative_sum(amount, *keys) for name, amount in amounts.items()}
        )

    # Range bounds are sampled, so materialize the slices to keep them the same for both reads.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sums = struct(
        *(F.sum(name).over(prior_slices).alias(name) for name in amounts)
    )
    # Only one group can cross each slice boundary, so this has fewer rows than there are slices.
    offsets = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            _SLICE_COLUMN,
            when(count("*").over(prior_slices) > 0, prior_sums).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    totals = {}
    for name, amount in amounts.items():
        local_sum = cumulative_sum(amount, *keys, _SLICE_COLUMN)
        offset = col("_carried")[name]
        totals[name] = coalesce(offset + local_sum, offset, local_sum)
    joined = sliced.join(broadcast(offsets), [*keys, _SLICE_COLUMN], "left")
    return joined.withColumns(totals).drop(_SLICE_COLUMN, "_carried")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but safe for skewed groups."""
    return add_running_totals(df, keys, order, {output_col: lit(1)})
