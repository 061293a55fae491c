"""Detect and collapse periodic runs: consecutive repetitions of a word sequence in a text.

A run of period ``q`` matches itself, shifted by ``q``, over at least ``q`` words. If the text is
split into blocks of about ``q / 2`` words, that range contains a full block that recurs ``q`` words
later. So for block sizes 2, 4, 8, ..., a convolution finds every occurrence of each block in the
window that follows it, and each match is extended as far as possible in both directions.

Texts are processed within their partition, with no shuffle, in O(n log^2 n) time for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from reelrank.llm import arrays
from reelrank.llm.arrays import Flat
from reelrank.llm.convolution import match_blocks

MIN_WORDS = 12

_RESULT_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"

# Total number of words across the windows in one convolution batch.
_WINDOW_WORDS = 2**15


class _PeriodicRanges(NamedTuple):
    """Half-open ranges of word positions, each with its candidate ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, selector: np.ndarray) -> _PeriodicRanges:
        return _PeriodicRanges(*(values[selector] for values in self))


def _iter_block_scales(
    min_words: int, max_text_length: int
) -> Iterator[tuple[int, range]]:
    """Yield each block size with the periods whose runs must contain such a block twice."""
    # Any 2b - 1 consecutive words contain an aligned block of size b, and at least half of a run
    # matches the words one period later.
    block_size = 2 ** (((min_words + 3) // 4).bit_length() - 1)
    min_period = 1
    while 2 * min_period <= max_text_length:
        yield block_size, range(
            min_period, min(4 * block_size - 1, max_text_length // 2 + 1)
        )
        block_size, min_period = 2 * block_size, 4 * block_size - 1


def _next_occurrence_distances(word_ids: np.ndarray) -> np.ndarray:
    """Return the distance to each word's next occurrence, or the array length if there is none."""
    keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = keys & 0xFFFFFFFF
    has_next = np.diff(keys >> 32) == 0
    distances = np.full(len(word_ids), len(word_ids))
    distances[positions[:-1][has_next]] = np.diff(positions)[has_next]
    return distances


class _RunFinder:
    """Finds periodic runs in a batch of texts encoded as integer word ids."""

    def __init__(self, texts: Flat) -> None:
        self._words, self._bounds = texts
        self._steps = _next_occurrence_distances(texts.data)
        self._names = [texts.data]

    def stretches(self, block_size: int, periods: range) -> _PeriodicRanges:
        """Return the maximal ranges with these periods that contain a block and its repetition."""
        start, period = self._seeds(block_size, periods)
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # Merge adjacent blocks with the same period so that they are extended only once.
        text_idx = self._bounds.searchsorted(start, "right") - 1
        is_first = arrays.run_start_mask(
            period, text_idx, start - block_size * np.arange(len(start))
        )
        end = start[np.roll(is_first, -1)] + block_size
        start = start[is_first]
        period = period[is_first]
        text_idx = text_idx[is_first]
        backward = self._agreement(start, period, start - self._bounds[text_idx], -1)
        forward = self._agreement(
            end, period, self._bounds[text_idx + 1] - end - period, 1
        )
        return _PeriodicRanges(start - backward, end + forward + period, period)

    def _seeds(self, block_size: int, periods: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and period of each block that recurs at a distance in ``periods``."""
        counts = np.maximum(np.diff(self._bounds) - periods.start, 0) // block_size
        starts = self._bounds[:-1].repeat(counts) + block_size * arrays.concat_ranges(
            0 * counts, counts
        )
        text_ends = self._bounds[1:].repeat(counts)
        # Skip blocks with a word that is missing from their window: they cannot match at any offset.
        missing_cumsum = arrays.lengths_to_offsets(self._steps >= periods.stop)
        candidates = np.flatnonzero(
            missing_cumsum[starts + block_size] == missing_cumsum[starts]
        )

        window = np.arange(periods.start, periods.stop + block_size - 1)[:, None]
        batch_size = max(1, _WINDOW_WORDS // len(window))
        seeds = [np.empty((2, 0), np.int64)]
        for batch_start in range(0, len(candidates), batch_size):
            batch = candidates[batch_start : batch_start + batch_size]
            start, text_end = starts[batch], text_ends[batch]
            blocks = self._words[start + np.arange(block_size)[:, None]]
            is_match = match_blocks(
                blocks, self._words.take(start + window, mode="clip")
            )
            offset, column = np.nonzero(
                is_match & (start + window[: len(periods)] + block_size <= text_end)
            )
            seeds.append(np.stack([start[column], periods.start + offset]))
        return tuple(np.concatenate(seeds, axis=1))

    def _names_of(self, level: int) -> np.ndarray:
        """Return an id for the n-gram of ``2 ** level`` words at each position (prefix doubling).

        Two ids are equal if and only if their n-grams are.
        """
        while len(self._names) <= level:
            ids = self._names[-1].astype(np.int64)
            half = 2 ** (len(self._names) - 1)
            self._names.append(
                pd.factorize(ids[:-half] << 32 | ids[half:])[0].astype(np.int32)
            )
        return self._names[level]

    def _agreement(
        self,
        boundary: np.ndarray,
        period: np.ndarray,
        max_length: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count the consecutive words from each boundary that equal the word one period later.

        Counts are capped at ``max_length``. Exponential search doubles the step size while it
        matches and then halves it, so long matches take few steps.
        """
        match_length = np.zeros(len(boundary), np.int64)

        def extend_matches(rows: np.ndarray, level: int) -> np.ndarray:
            width = 1 << level
            rows = rows[match_length[rows] + width <= max_length[rows]]
            if len(rows):
                ngram_ids = self._names_of(level)
                pos = boundary[rows] + (
                    match_length[rows] if direction > 0 else -match_length[rows] - width
                )
                rows = rows[ngram_ids[pos] == ngram_ids[pos + period[rows]]]
                match_length[rows] += width
            return rows

        active_rows = [np.arange(len(boundary))]
        while len(active_rows[-1]):
            active_rows.append(extend_matches(active_rows[-1], len(active_rows) - 1))
        for level in reversed(range(len(active_rows) - 2)):
            extend_matches(active_rows[level + 1], level)
        return match_length


def _find_runs(texts: Flat, min_words: int) -> _PeriodicRanges:
    """Return all runs sorted by start and period, with positions relative to the whole batch."""
    finder = _RunFinder(texts)
    results = [np.empty((3, 0), np.int64)]
    for block_size, periods in _iter_block_scales(
        min_words, int(np.diff(texts.offsets).max())
    ):
        start, end, period = candidates = finder.stretches(block_size, periods)
        results.append(
            np.stack(candidates.take(end - start >= np.maximum(min_words, 2 * period)))
        )
    runs = _PeriodicRanges(*np.concatenate(results, axis=1))
    # Multiples of a run's period yield the same range, so deduplicate, keeping the smallest period.
    runs = runs.take(np.lexsort((runs.period, runs.end, runs.start)))
    runs = runs.take(arrays.run_start_mask(runs.start, runs.end))
    return runs.take(np.lexsort((runs.period, runs.start)))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and each text's offset into them."""
    data, offsets = arrays.flatten(texts, after=b" ")
    in_word = ~arrays.is_space(data)
    starts, ends = arrays.find_true_runs(in_word)
    words = Flat(data[in_word], arrays.lengths_to_offsets(ends - starts)).to_binary()
    return words, starts.searchsorted(offsets)


def analyse_runs(texts: pa.Array, min_words: int = MIN_WORDS) -> pa.StructArray:
    """Return the ``runs`` and the ``collapsed`` form of each text in a non-empty batch."""
    words, offsets = _split_words(texts)
    encoded = Flat(words.dictionary_encode().indices.to_numpy(), offsets)
    start, end, period = _find_runs(encoded, min_words)

    fields = [start - offsets[encoded.owners(start)], end - start, period]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    start_counts, end_counts = (
        np.bincount(pos, minlength=len(words) + 1) for pos in (start + period, end)
    )
    keep_idx = np.flatnonzero((start_counts - end_counts).cumsum()[:-1] == 0)
    collapsed = pc.binary_join(
        Flat(words.take(keep_idx), keep_idx.searchsorted(offsets)).to_lists(), b" "
    )
    columns = [
        Flat(runs, start.searchsorted(offsets)).to_lists(),
        collapsed.cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add each text's periodic ``runs`` and a ``collapsed`` text with the repetitions removed.

    Words are split on ASCII whitespace. A run is a maximal periodic range spanning at least
    ``min_words`` words and two periods. It is described by its zero-based ``start`` word index, its
    ``length`` and its smallest ``period``. Runs may overlap or nest, and are sorted by start and
    then period. A word is dropped if it lies in any run past that run's first period; the remaining
    words are joined with single spaces.

    A null or empty text has no runs and collapses to an empty string. Long texts are searched in
    full, for periods up to half their length. Only ``text`` is read, so null ids pass through and
    duplicate rows get identical results. Empty input yields empty output. Existing ``runs`` and
    ``collapsed`` columns are overwritten, and all other columns are preserved.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least two words, not {min_words}")

    def periodic_runs(texts: pa.Array) -> pa.Array:
        return analyse_runs(texts, min_words)

    result_df = docs.withColumn(
        "runs", arrays.text_function(periodic_runs, _RESULT_SCHEMA)("text")
    )
    return result_df.withColumns(
        {"runs": result_df["runs.runs"], "collapsed": result_df["runs.collapsed"]}
    )


def longest_run(runs: Column | str) -> Column:
    """Return a text's longest run, or null if it has none. Ties go to the first run listed."""

    def pick_longer(longest: Column, run: Column) -> Column:
        return when(run["length"] > longest["length"], run).otherwise(longest)

    return aggregate(runs, get(runs, 0), pick_longer)
