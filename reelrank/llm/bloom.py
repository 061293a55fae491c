"""A blocked Bloom filter that is built, broadcast and probed using only Spark SQL functions.

It approximates a set that is too large to broadcast, so that only rows that may be in the set are
shuffled for the join. Each key sets four bits of one 64-bit word, following Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters" (2007). There are no false negatives.
The false positive rate is about 3% at one byte per key, 0.5% at two and 0.1% at four.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from reelrank.sources.scratch import materialize

_BITS_SET, _PLACE_BITS = 4, 6
_PAGE_WORDS = 512
_TARGET_BYTES_PER_KEY = 8


def _word_index(key_hash: Column, num_pages: int) -> Column:
    return shiftrightunsigned(key_hash, _BITS_SET * _PLACE_BITS) % (
        num_pages * _PAGE_WORDS
    )


def _page(word_index: Column) -> Column:
    return call_function("div", word_index, lit(_PAGE_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, n * _PLACE_BITS).bitwiseAND(63) for n in range(_BITS_SET)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A materialized ``table`` of ``pages`` rows, each with a page number and an array of words."""

    table: DataFrame
    pages: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_hash: Column, max_bytes: int) -> BloomFilter:
        """Build a filter from 64-bit hashes, capped at ``max_bytes`` but at least a 4 KiB page."""
        size_bytes = min(keys_df.count() * _TARGET_BYTES_PER_KEY, max_bytes)
        num_pages = max(1, size_bytes // (8 * _PAGE_WORDS))
        zero_words = keys_df.sparkSession.range(num_pages * _PAGE_WORDS).select(
            "id", lit(0)
        )
        masks = keys_df.select(
            _word_index(key_hash, num_pages).alias("word"),
            _bit_mask(key_hash).alias("bits"),
        )
        words = (
            masks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
        )
        sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
        table = words.groupBy(_page(col("word")).alias("page")).agg(
            sorted_words.alias("words")
        )
        return cls(materialize(table), num_pages)

    def mark(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Flag possible members in ``output_col``. No existing column may start with that name."""
        hash_col = f"{output_col}_hash"
        page_col = f"{output_col}_page"
        word_index = _word_index(col(hash_col), self.pages)
        mask = _bit_mask(col(hash_col))
        table = broadcast(self.table.toDF(page_col, output_col))
        joined = df.withColumn(hash_col, key_hash).join(
            table, _page(word_index) == col(page_col)
        )
        bits = get(output_col, (word_index % _PAGE_WORDS).cast("int"))
        return joined.withColumn(output_col, bits.bitwiseAND(mask) == mask).drop(
            hash_col, page_col
        )
