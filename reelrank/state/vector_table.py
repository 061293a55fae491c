"""Store and search precomputed vectors of a single dimension, inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelrank.operators.admission import infer_dimension, vector_status
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import Metric
from reelrank.sources.store import Commit, Snapshot, Table

VECTORS = Table("vectors", "video_id BIGINT, embedding ARRAY<FLOAT>")

_DIMENSION_KEY = "vector_dimension"


def save_vectors(commit: Commit, videos: DataFrame) -> DataFrame:
    """Store the valid vectors of the most common dimension and quarantine the rest.

    Returns every video's ``embedding`` and ``status``, read back from the store.
    """
    dimension = commit.properties[_DIMENSION_KEY] = infer_dimension(videos)
    validated = videos.select(
        "video_id", "embedding", vector_status(dimension).alias("status")
    )
    is_valid = col("status") == "ok"
    valid, quarantined = commit.replace_all(
        {
            VECTORS: validated.filter(is_valid),
            "vector_quarantine": validated.filter(~is_valid),
        }
    )
    return quarantined.unionByName(valid.withColumn("status", lit("ok")))


def build_index_for_requests(
    snapshot: Snapshot, requests: DataFrame, metric: Metric
) -> ExactIndex:
    """Build an exact index over the stored vectors at their recorded dimension.

    Raises ``ValueError`` if the most common request dimension differs. Such requests come from a
    different encoder and would all return no results.
    """
    stored_dim = snapshot.properties[_DIMENSION_KEY]
    request_dim = infer_dimension(requests)
    if stored_dim and request_dim and request_dim != stored_dim:
        raise ValueError(
            f"the vectors in {snapshot.root} have {stored_dim} numbers, but the requests have {request_dim}"
        )
    items = snapshot.read(VECTORS).withColumnRenamed("video_id", "item")
    return ExactIndex(items, metric, stored_dim or request_dim or 1)
