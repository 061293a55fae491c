"""Helpers to read a corpus, derive row keys and join annotations back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from reelrank.limits import ConfigLimit
from reelrank.llm.bloom import BloomFilter
from reelrank.operators import skew
from reelrank.sources.scratch import materialize

KEY = "row_key"
KEY_FIELD = f"{KEY} STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

# Annotations up to this in-memory size are broadcast to avoid shuffling the documents. For larger
# ones, a Bloom filter of up to this size is broadcast so unannotated documents skip the shuffle.
BROADCAST_BYTES = ConfigLimit("spark.reelrank.llm.broadcastBytes", 48 * 2**20)

_ROW_OVERHEAD = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across cores even if it is a single small file."""
    return skew.spread(read_table(spark, data_dir, "documents"))


def row_key() -> Column:
    """Build a document key that works with null or duplicate ids. Identical rows share a key."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias(KEY)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a DataFrame read directly from files is small enough to broadcast.

    Compression ratios vary widely, so row sizes are also measured when the files are small.
    """
    limit = BROADCAST_BYTES.of(materialized_df)
    if skew.estimate_input_bytes(materialized_df) > limit:
        return False
    total_bytes = F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD)
    return (materialized_df.agg(total_bytes).first()[0] or 0) <= limit


def _should_use_bloom_filter(keys_df: DataFrame, annotations_df: DataFrame) -> bool:
    """Check that a filter has at least a byte per annotation and both sides hash keys alike."""
    same_type = keys_df.dtypes[0][1] == dict(annotations_df.dtypes)[KEY]
    return same_type and annotations_df.count() <= BROADCAST_BYTES.of(annotations_df)


def _join_with_prefix(
    docs: DataFrame, annotations_df: DataFrame, how: str, key: Column | None
) -> tuple[DataFrame, str]:
    """Join with annotation columns prefixed to avoid collisions; return the result and the prefix.

    Inner joins are assumed to match nearly every row, so they skip the Bloom filter.
    """
    prefix = "_note_"
    while any(name.lower().startswith(prefix) for name in docs.columns):
        prefix += "_"
    annotations_df = materialize(annotations_df)
    prefixed = annotations_df.toDF(*(prefix + name for name in annotations_df.columns))
    keyed = docs.withColumn(prefix, row_key() if key is None else key)
    join_condition = col(prefix) == col(prefix + KEY)

    if fits_broadcast(annotations_df):
        joined = keyed.join(broadcast(prefixed), join_condition, how)
    elif how != "inner" and _should_use_bloom_filter(
        keyed.select(prefix), annotations_df
    ):
        bloom_filter = BloomFilter.of(
            annotations_df, xxhash64(KEY), BROADCAST_BYTES.of(annotations_df)
        )
        candidate_col = f"{prefix}_passes"
        flagged = bloom_filter.mark(keyed, xxhash64(prefix), candidate_col)
        joined = flagged.filter(col(candidate_col)).join(prefixed, join_condition, how)
        if how != "left_semi":
            joined = joined.unionByName(
                flagged.filter(~col(candidate_col)), allowMissingColumns=True
            )
        joined = joined.drop(candidate_col)
    else:
        joined = keyed.join(prefixed, join_condition, how)
    return joined.drop(prefix, prefix + KEY), prefix


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``annotations_df``, which has one row per ``row_key``; unmatched rows get nulls."""
    joined, prefix = _join_with_prefix(docs, annotations_df, "left", key)
    annotation_cols = [name for name in annotations_df.columns if name != KEY]
    annotated = joined.withColumns(
        {name: col(prefix + name) for name in annotation_cols}
    )
    return annotated.drop(*(prefix + name for name in annotation_cols))


def semi_join(
    docs: DataFrame, keys_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is in ``keys_df``, unchanged."""
    return _join_with_prefix(docs, keys_df.select(KEY), "left_semi", key)[0]


def anti_join(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in ``keys_df``, unchanged."""
    return _join_with_prefix(docs, keys_df.select(KEY), "left_anti", None)[0]


def repeated(
    docs: DataFrame, copies_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the ``copies`` count for its ``row_key``."""
    joined, prefix = _join_with_prefix(
        docs, copies_df.select(KEY, "copies"), "inner", key
    )
    return replicate_rows(joined, prefix + "copies")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the value of ``count_col``, then drop that column."""
    copies = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return df.withColumn(count_col, copies).drop(count_col)
