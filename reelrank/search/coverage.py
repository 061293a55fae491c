"""Count the videos that meet a similarity threshold per query, without materializing the pairs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.fields import fingerprint
from reelrank.functions.matrices import to_matrix, normalize_rows
from reelrank.functions.vectors import is_nonzero
from reelrank.operators.skew import salted_join
from reelrank.search.exact import ExactIndex
from reelrank.search.kernel import iter_chunk_grid
from reelrank.search.metrics import meets_cosine_threshold
from reelrank.search.tiles import scan_all


def _count_block_matches(
    probes: pa.Table, items: pa.Table, min_cosine: float
) -> pa.Table:
    left = to_matrix(probes["embedding"])
    right = to_matrix(items["embedding"])
    unit_left = normalize_rows(left)
    unit_right = normalize_rows(right)
    max_cosines = np.full(len(left), -np.inf)
    match_counts = np.zeros(len(left), np.int64)
    for rows, columns in iter_chunk_grid(len(left), len(right)):
        cosines = unit_left[rows] @ unit_right[columns].T
        max_cosines[rows] = np.maximum(max_cosines[rows], cosines.max(axis=1))
        match_counts[rows] += meets_cosine_threshold(
            cosines, left[rows], right[columns], min_cosine
        ).sum(axis=1)
    return pa.table(
        {"probe": probes["probe"], "best": max_cosines, "good": match_counts}
    )


def count_good_matches(
    queries: DataFrame, index: ExactIndex, min_cosine: float
) -> DataFrame:
    """Replace each query's ``embedding`` with ``best_cosine`` and ``good_matches`` columns.

    ``good_matches`` counts items with cosine >= ``min_cosine``. Zero vectors never match.
    """
    keyed_queries = queries.withColumn("probe", fingerprint("embedding"))
    probes = (
        keyed_queries.filter(is_nonzero("embedding"))
        .select("probe", "embedding")
        .distinct()
    )
    schema = (
        StructType([probes.schema["probe"]]).add("best", "double").add("good", "long")
    )
    items = index.items.filter(is_nonzero("embedding"))
    kernel = partial(_count_block_matches, min_cosine=min_cosine)
    block_stats = scan_all(
        probes, items, index.size, index.dimension, kernel, schema
    ).rows
    probe_stats = block_stats.groupBy("probe").agg(
        F.max("best").alias("best_cosine"), F.sum("good").alias("good_matches")
    )
    query_stats = salted_join(
        keyed_queries.drop("embedding"), probe_stats, "probe", "left"
    )
    return query_stats.drop("probe").fillna({"good_matches": 0})
