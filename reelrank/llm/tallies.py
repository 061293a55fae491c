"""Aggregate counts over a DataFrame into a fixed-size array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_counts(
    df: DataFrame, size: int, count_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the arrays of ``size`` integers that ``count_fn`` returns for each batch of ``df``.

    Counts are pre-aggregated per partition and then summed by Spark, so at most ``size`` values are
    collected to the driver regardless of the input size.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": indices, "n": counts[indices]})

    sums = df.mapInArrow(sum_partition, "slot BIGINT, n BIGINT").groupBy("slot")
    sums = sums.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return counts
