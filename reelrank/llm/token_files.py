"""Store a corpus as a single ordered stream of token ids in grammar-compressed shards.

A token folder contains two Parquet tables. ``shards`` has one row per shard of whole documents,
with their ids and lengths, a Re-Pair :class:`~reelrank.llm.grammar.Grammar` of their tokens, the
shard's partition (``part``) and its ``offset`` within that partition. ``parts`` is written last and
records where each partition starts in the stream. Both go through Spark's commit protocol, so task
retries do not produce duplicates.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from reelrank.limits import ConfigLimit
from reelrank.llm import arrays
from reelrank.llm.corpus import fits_broadcast
from reelrank.llm.encoding import BatchEncoder, is_plain_byte_level_bpe
from reelrank.llm.expressions import valid_utf8_text
from reelrank.llm.grammar import GRAMMAR_COLUMNS, Grammar
from reelrank.operators import skew

# Target size of the stored input that each task sorts and encodes.
PART_BYTES = ConfigLimit("spark.reelrank.llm.tokenPartBytes", 32 * 2**20)

# Bytes of text per Arrow batch. A shard combines the token ids of several batches.
_BATCH_BYTES = 2**20

_SHARDS_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, "
    + GRAMMAR_COLUMNS
)
_PARTS_SCHEMA = "part INT, part_start BIGINT"

# Spark's default size estimate for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Each shard is a 1-2 MB row, so the Parquet writer must check its buffer sizes after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.statistics.truncate.length": "16",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 3 * 2**20,
) -> None:
    """Tokenize every text, append ``end_id`` and write the token ids ordered by ``doc_id``.

    ``folder`` must not already contain tokens. A shard is closed once it covers ``shard_bytes`` of
    text; documents are never split. A null or empty text is stored as just ``end_id``. Duplicate
    rows are preserved, rows with the same id are ordered by text hash, and null ids sort last.
    Empty input produces an empty stream. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})
    by_words = is_plain_byte_level_bpe(tokenizer_json)

    def get_encoder() -> BatchEncoder:
        # A worker reuses its copy of a broadcast across tasks and releases it with the stage,
        # which is exactly the useful lifetime of the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BatchEncoder(
                broadcast.value["definition"], by_words
            )
        return broadcast.value["encoder"]

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        offset = 0
        encoded_batches = _encode_batches(
            batches, get_encoder, end_id, min(shard_bytes, 2 * _BATCH_BYTES)
        )
        for shard in _group_into_shards(encoded_batches, shard_bytes):
            ids = shard["ids"].flatten().to_numpy()
            yield pa.record_batch(
                {
                    "part": shard["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(shard)], shard["doc_id"]
                    ),
                    "doc_lengths": [
                        shard["ids"].value_lengths().to_numpy().astype(np.int64)
                    ],
                    **{
                        name: [data]
                        for name, data in Grammar.compress(ids).to_columns().items()
                    },
                }
            )
            offset += len(ids)
            # Otherwise the allocator retains the encoder's hash table memory, even on idle workers.
            pa.default_memory_pool().release_unused()

    # The last two sort keys mitigate skew by splitting a hot id, or even a heavily duplicated row.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        valid_utf8_text(),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    shards = (
        keyed_docs.repartitionByRange(_choose_partition_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(compress_partition, _SHARDS_SCHEMA)
    )
    with arrays.batches_of(spark, _BATCH_BYTES):
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/shards")

    # The unpartitioned window sees only one row per task of the write above.
    written_shards = _read_table(spark, folder, "shards", _SHARDS_SCHEMA)
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], BatchEncoder],
    end_id: int,
    max_bytes: int,
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield batch slices with ``text`` replaced by token ``ids``, and their text size in bytes."""
    for batch in arrays.split_batches(batches, limit=max_bytes):
        data, offsets = encoder().encode(batch["text"])
        ids = arrays.Flat(
            np.insert(data, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield batch.drop_columns("text").append_column("ids", ids.to_lists()), batch[
            "text"
        ].nbytes


def _group_into_shards(
    encoded_batches: Iterable[tuple[pa.RecordBatch, int]], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they cover ``shard_bytes`` of text."""
    buffer, buffered_bytes = [], 0
    for batch, text_bytes in encoded_batches:
        buffer.append(batch)
        buffered_bytes += text_bytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _choose_partition_count(docs: DataFrame) -> int:
    input_bytes = skew.estimate_input_bytes(docs)
    task_slots = skew.count_task_slots(docs)
    if input_bytes >= _UNKNOWN_SIZE:
        return skew.choose_shuffle_partitions(docs)
    return task_slots * (input_bytes // (PART_BYTES.of(docs) * task_slots) + 1)


def _read_table(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards, adding each one's ``start`` offset in the full token stream."""
    parts = _read_table(spark, folder, "parts", _PARTS_SCHEMA)
    parts = F.broadcast(parts) if fits_broadcast(parts) else parts
    shards = _read_table(spark, folder, "shards", _SHARDS_SCHEMA).join(parts, "part")
    return shards.withColumn("start", col("part_start") + col("offset"))


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode every stored document.

    Returns one row per document with ``doc_id``, its ``start`` offset in the stream, ``n_tokens``
    and ``ids_crc32``, a checksum of its token ids as little-endian 32-bit integers. The token
    ``ids`` are included if ``with_ids`` is true.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            lengths = np.array(shard["doc_lengths"])
            ids = Grammar.from_columns(shard).decode()
            offsets = arrays.lengths_to_offsets(lengths)
            documents = np.split(ids.astype("<u4", copy=False), offsets[1:-1])
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": [zlib.crc32(document) for document in documents],
            }
            if with_ids:
                columns["ids"] = arrays.Flat(ids.astype(np.int32), offsets).to_lists()
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return read_shards(spark, folder).mapInArrow(
        decode, schema + ", ids ARRAY<INT>" * with_ids
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    The stored rule lengths allow random access, so the rest of each shard is not decompressed.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            ids = Grammar.from_columns(shard).decode(
                start - shard["start"], stop - shard["start"]
            )
            slice_start = max(start, shard["start"])
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids.astype(np.int32)]}
            )

    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    shards = read_shards(spark, folder).filter(overlaps)
    # A literal range filter is pushed down to the scan, which skips the files of all other parts.
    min_part, max_part = shards.agg(F.min("part"), F.max("part")).first()
    shards = shards.filter(col("part").between(lit(min_part), lit(max_part)))
    return shards.mapInArrow(decode, "start BIGINT, ids ARRAY<INT>")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]
