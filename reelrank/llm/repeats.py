"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

The corpus is too large to index in one task, so it is partitioned by content. The *anchor*
(minimizer) of a ``min_length``-byte window is the minimum hash of its shorter substrings, and
consecutive windows with the same anchor form a *segment*. Equal windows have equal anchors, so
sharding by anchor misses no repeats. Each shard is suffix-sorted and searched using its
Burrows-Wheeler transform. Hashes are only used for partitioning; matches are based on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    inline,
    inline_outer,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)

from reelrank.limits import ROWS_PER_KEY, ConfigLimit
from reelrank.llm import arrays, bwt
from reelrank.llm import expressions as E
from reelrank.llm.corpus import KEY, KEY_FIELD, row_key, join_annotations
from reelrank.operators import skew
from reelrank.sources.scratch import materialize

# Target size in bytes of a shard of distinct segments, which are suffix-sorted together.
SHARD_BYTES = ConfigLimit("spark.reelrank.llm.suffixShardBytes", 2**18)

_WINDOWS_PER_SEGMENT = 256
_SECTION_BYTES = 2**17
_SEGMENT_KEYS = ["anchor", "piece_hash"]


class _Segments(NamedTuple):
    """Runs of windows starting in ``[starts, ends)``; ``periodic`` runs may repeat internally."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, reduce_fn) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the final halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= arrays.ODD_MULTIPLIER
    mixed += right
    return mixed


def _split_into_segments(
    texts: arrays.Flat, length: int, anchor_length: int
) -> _Segments:
    """Group the windows of each text into segments."""
    hashes = _sliding_reduce(
        texts.data * arrays.ODD_MULTIPLIER, anchor_length, _hash_pair
    )
    anchors = _sliding_reduce(hashes, length - anchor_length + 1, np.minimum)
    long_enough = np.diff(texts.offsets) >= length
    lower = texts.offsets[:-1][long_enough]
    upper = texts.offsets[1:][long_enough] - length + 1

    anchor_changed = arrays.run_start_mask(anchors)
    bounds = np.unique(np.concatenate([np.flatnonzero(anchor_changed), lower, upper]))
    in_text = lower.searchsorted(bounds[:-1], "right") > upper.searchsorted(
        bounds[:-1], "right"
    )
    starts = bounds[:-1][in_text]
    ends = bounds[1:][in_text]
    counts = -(-(ends - starts) // _WINDOWS_PER_SEGMENT)
    starts = (
        np.repeat(starts, counts)
        + arrays.concat_ranges(0 * counts, counts) * _WINDOWS_PER_SEGMENT
    )
    ends = np.minimum(np.repeat(ends, counts), starts + _WINDOWS_PER_SEGMENT)

    # If the minimum is unchanged after the anchor leaves the window, the anchor occurs twice.
    recurrences = np.flatnonzero(
        (hashes[: len(anchors)] == anchors)[:-1] & ~anchor_changed[1:]
    )
    periodic = np.searchsorted(recurrences, ends) > np.searchsorted(recurrences, starts)
    return _Segments(anchors[starts].view(np.int64), starts, ends, periodic)


def _iter_segments(
    batches: Iterable[pa.RecordBatch], column: str, length: int, anchor_length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _Segments, arrays.Flat]]:
    """Yield source rows, offsets within those rows, segments, and the bytes the segments index.

    Long texts are processed in overlapping sections, which does not affect any window's anchor.
    """
    for batch in arrays.split_batches(batches, column, _SECTION_BYTES):
        texts = arrays.flatten(batch[column])
        counts = -(
            -np.maximum(np.diff(texts.offsets) - length + 1, 0) // _SECTION_BYTES
        )
        row_ids = np.arange(len(batch)).repeat(counts)
        section_offsets = arrays.concat_ranges(0 * counts, counts) * _SECTION_BYTES
        starts = texts.offsets[row_ids] + section_offsets
        ends = np.minimum(
            starts + _SECTION_BYTES + length - 1, texts.offsets[row_ids + 1]
        )
        for chunk in arrays.bounded_slices(ends - starts, _SECTION_BYTES):
            sections = texts.cut(starts[chunk], ends[chunk])
            segments = _split_into_segments(sections, length, anchor_length)
            section_ids = sections.owners(segments.starts)
            offsets = (
                section_offsets[chunk][section_ids]
                + segments.starts
                - sections.offsets[section_ids]
            )
            yield batch.drop_columns(column).take(
                row_ids[chunk][section_ids]
            ), offsets, segments, sections


def _locate_segments(
    batches: Iterable[pa.RecordBatch], **lengths: int
) -> Iterator[pa.RecordBatch]:
    for rows, offsets, segments, _ in _iter_segments(batches, "text", **lengths):
        yield pa.record_batch(
            {
                KEY: rows[KEY],
                "anchor": segments.anchors,
                "start": offsets.astype(np.int32),
                "windows": (segments.ends - segments.starts).astype(np.int32),
                "periodic": segments.periodic,
            }
        )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for rows, offsets, segments, sections in _iter_segments(
        batches, "content", length, anchor_length
    ):
        yield pa.record_batch(
            {
                KEY: rows[KEY],
                "anchor": segments.anchors,
                "start": (rows["start"].to_numpy() + offsets).astype(np.int32),
                "content": sections.cut(
                    segments.starts, segments.ends + length - 1
                ).to_binary(),
                "copies": rows["copies"],
            }
        )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans of a shard's segments that are covered by repeated windows."""
    segments = arrays.flatten(shard["content"].combine_chunks(), after=b"\0")
    text = np.append(segments.data.astype(np.uint16) + 2, np.uint16(0))
    text[segments.offsets[1:] - 1] = 1
    sizes = np.diff(segments.offsets)
    # Segments are deduplicated before indexing, so each suffix represents all of its copies.
    is_repeat = bwt.repeat_start_mask(text, length)[:-1]
    is_repeat |= np.repeat(shard["copies"].to_numpy() > 1, sizes)
    is_repeat &= np.arange(len(is_repeat)) + length < np.repeat(
        segments.offsets[1:], sizes
    )

    starts, ends = arrays.find_true_runs(is_repeat)
    segment_ids = segments.owners(starts)
    matches = shard.select(_SEGMENT_KEYS).take(segment_ids)
    matches = matches.append_column(
        "first", pa.array(starts - segments.offsets[segment_ids])
    )
    return matches.append_column(
        "stop", pa.array(ends - segments.offsets[segment_ids] + length - 1)
    )


def _find_candidate_spans(
    docs: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``content`` of windows whose anchor recurs, as only those can be repeats."""
    schema = f"{KEY_FIELD}, anchor BIGINT, start INT, windows INT, periodic BOOLEAN"
    locate_fn = partial(_locate_segments, length=length, anchor_length=anchor_length)
    locations = materialize(
        docs.select(row_key(), "text").mapInArrow(locate_fn, schema)
    )
    is_repeated = ((count("*") > 1) | bool_or("periodic")).alias("twice")
    num_salts = (
        ceil(count("*") / ROWS_PER_KEY.of(docs))
        .cast("int")
        .alias(skew.NUM_SALTS_COLUMN)
    )
    repeated = materialize(
        locations.groupBy("anchor")
        .agg(is_repeated, num_salts)
        .filter("twice")
        .drop("twice")
    )
    hot_keys = skew.select_keys_to_salt(repeated)
    window_starts = E.span(col("start"), col("start") + col("windows"))
    candidates = (
        skew.join_with_hot_keys(
            locations, repeated.select("anchor"), ["anchor"], hot_keys, "left_semi"
        )
        .groupBy(KEY)
        .agg(E.merge_spans(collect_set(window_starts)).alias("runs"))
    )

    def extract_runs(data):
        def extract_run(run):
            content = substring(
                data, run["start"] + 1, run["end"] - run["start"] + length - 1
            )
            return struct(run["start"].alias("start"), content.alias("content"))

        return transform("runs", extract_run)

    annotated = join_annotations(docs.select("doc_id", "text"), candidates).filter(
        col("runs").isNotNull()
    )
    annotated = annotated.select(
        row_key(), E.let(col("text").cast("binary"), extract_runs).alias("found")
    )
    return annotated.select(
        KEY, inline_outer("found"), lit(1).cast("long").alias("copies")
    )


def _find_repeat_spans(
    candidates: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``repeat_spans`` covered by repeated windows for each key in ``candidates``.

    A skewed anchor can have too many distinct segments for one shard, such as a line that appears
    in a third of all documents. Its segments are searched recursively as a separate corpus with
    longer anchors. In the worst case, the anchor covers the entire window.
    """
    extract_fn = partial(_extract_segments, length=length, anchor_length=anchor_length)
    schema = f"{KEY_FIELD}, anchor BIGINT, start INT, content BINARY, copies BIGINT"
    segments = candidates.mapInArrow(extract_fn, schema).withColumn(
        "piece_hash", xxhash64("content")
    )
    segments = materialize(segments)
    deduped = materialize(
        segments.groupBy(*_SEGMENT_KEYS, "content").agg(F.sum("copies").alias("copies"))
    )

    shard_bytes = SHARD_BYTES.of(segments)
    size = F.sum(F.length("content"))
    is_skewed = (size > shard_bytes) & lit(anchor_length < length)
    anchor_stats = deduped.groupBy("anchor").agg(
        size.alias("size"), is_skewed.alias("crowded")
    )
    total_bytes, has_skew = anchor_stats.agg(F.sum("size"), bool_or("crowded")).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    if has_skew:
        skewed_anchors = materialize(anchor_stats.filter("crowded").select("anchor"))
        segment_key = struct(
            col("anchor").alias("doc_id"), col("piece_hash").alias("text_hash")
        )
        skewed = skew.salted_join(
            deduped, skewed_anchors, "anchor", "left_semi"
        ).select(segment_key.alias(KEY), lit(0).alias("start"), "content", "copies")
        next_anchor_length = min(length, anchor_length + max(1, length // 2))
        skewed_matches = _find_repeat_spans(skewed, length, next_anchor_length).select(
            f"{KEY}.*", inline("repeat_spans")
        )
        non_skewed = skew.salted_join(deduped, skewed_anchors, "anchor", "left_anti")
        matches = _search_shards(non_skewed, num_shards, length).union(skewed_matches)
    else:
        matches = _search_shards(deduped, num_shards, length)

    span = E.span(col("start") + col("first"), col("start") + col("stop"))
    occurrences = skew.salted_join(
        segments.drop("content"), materialize(matches), _SEGMENT_KEYS
    )
    return occurrences.groupBy(KEY).agg(
        E.merge_spans(collect_set(span)).alias("repeat_spans")
    )


def _search_shards(segments: DataFrame, num_shards: int, length: int) -> DataFrame:
    sharded = segments.withColumn("shard", skew.hash_bucket(num_shards, "anchor"))
    grouped = sharded.repartition(
        skew.choose_shuffle_partitions(segments), "shard"
    ).groupBy("shard")
    schema = "anchor BIGINT, piece_hash BIGINT, first BIGINT, stop BIGINT"
    return grouped.applyInArrow(lambda shard: _search_shard(shard, length), schema)


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove all substrings of at least ``min_length`` bytes that occur more than once.

    Adds ``repeat_spans``, the maximal removed ranges as byte offsets into the UTF-8 text, and
    ``kept``, the remaining bytes. A span boundary may split a multi-byte character. All occurrences
    are removed, including the first, so no tie-breaking is needed and duplicate rows count as
    repeats of each other. Occurrences may overlap or share a document, but never cross documents.

    Null and short texts have no spans, and ``kept`` is empty for a null text. Long texts are not
    truncated, null ids are preserved, and empty input gives empty output. Existing ``repeat_spans``
    and ``kept`` columns are overwritten; all other columns are preserved.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    anchor_length = max(1, min_length * 8 // 25)
    candidates = _find_candidate_spans(docs, min_length, anchor_length)
    repeat_spans = _find_repeat_spans(candidates, min_length, anchor_length)

    def remove_spans(data):
        parts = transform(
            E.complement_spans(col("repeat_spans"), F.length(data)),
            lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    annotated = join_annotations(docs, repeat_spans).withColumn(
        "repeat_spans", E.coalesce_spans("repeat_spans")
    )
    return annotated.withColumn(
        "kept", E.let(E.coalesce_text("text").cast("binary"), remove_spans)
    )
