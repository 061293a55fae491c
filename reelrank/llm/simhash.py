"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from reelrank.llm import arrays, corpus
from reelrank.llm.corpus import KEY
from reelrank.llm.pigeonhole import build_hamming_edges
from reelrank.operators import skew
from reelrank.operators.graphs import find_connected_components
from reelrank.sources.scratch import materialize

SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    flat = arrays.flatten(pc.ascii_lower(texts), after=b" ")
    is_space = arrays.is_space(flat.data)
    starts, ends = arrays.find_true_runs(~is_space)
    keep_mask = ~is_space
    keep_mask[ends] = True
    normalised = np.where(is_space, np.uint8(0x20), flat.data)[keep_mask].tobytes()
    word_offsets = arrays.lengths_to_offsets(ends - starts + 1)

    first_word = np.searchsorted(starts, flat.offsets)
    word_counts = np.diff(first_word)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_words = arrays.concat_ranges(first_word[:-1], shingle_counts)
    end_offsets = word_offsets[start_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        normalised.__getitem__,
        map(slice, word_offsets[start_words].tolist(), end_offsets.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(start_words)
    )

    non_empty = np.flatnonzero(shingle_counts)
    hash_offsets = arrays.lengths_to_offsets(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), hash_offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words hash to 0.
    Tied bits are set to 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return _compute_fingerprints(texts, shingle_words)

    return arrays.text_function(simhash, "BIGINT")(text)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint (``code``) and the minimum key in its group (``leader``)."""

    def min_key_nulls_last(key: str) -> Column:
        return min_by(key, struct(col(key)["doc_id"].isNull(), key)).alias("leader")

    fingerprints = docs.select(
        corpus.row_key(), fingerprint("text", shingle_words).alias("code")
    )
    fingerprints = materialize(fingerprints)
    # Deduplicate fingerprints so that exact duplicates add no cost to the search below.
    deduped = materialize(fingerprints.groupBy("code").agg(min_key_nulls_last(KEY)))
    components = find_connected_components(
        build_hamming_edges(deduped.select("code"), max_distance)
    )
    clustered = materialize(
        deduped.join(components.withColumnRenamed("node", "code"), "code")
    )
    min_keys = clustered.groupBy("group").agg(min_key_nulls_last("leader"))
    relabelled = skew.salted_join(clustered.drop("leader"), min_keys, "group").select(
        "code", "leader"
    )
    representatives = deduped.join(clustered, "code", "left_anti").unionByName(
        relabelled
    )
    return skew.salted_join(fingerprints, materialize(representatives), "code")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and the
    search finds every such pair. ``component_id`` is the lowest id in the connected component, and
    is null only if all its ids are null. Null and empty texts have fingerprint 0, so they are
    grouped together. Texts are not truncated, duplicate rows produce duplicate results, empty input
    gives empty output, and other columns are ignored.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        col(KEY)["doc_id"].alias("doc_id"),
        col("code").alias("fingerprint"),
        col("leader")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row from each group found by :func:`near_duplicate_groups`.

    The row with the lowest id is kept, with nulls sorted last and ties broken by the lowest text
    hash. Exact duplicate rows are reduced to one.
    """
    key_counts = (
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy(KEY, "leader")
        .count()
    )
    is_representative = col(KEY) == col("leader")
    duplicates = materialize(key_counts.filter(~is_representative | (col("count") > 1)))
    unique_docs = corpus.anti_join(docs, duplicates)
    duplicated_representatives = duplicates.filter(is_representative)
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        corpus.semi_join(docs, duplicated_representatives).dropDuplicates(
            ["doc_id", "text"]
        )
    )
