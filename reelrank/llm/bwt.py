"""Longest common prefix (LCP) computation on the Burrows-Wheeler transform of one shard.

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013).
"""

from __future__ import annotations

import numpy as np

from reelrank.llm.arrays import run_start_mask, concat_ranges

_SYMBOL_BITS = 9


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``text`` must contain symbols below 512 and end with a unique 0 sentinel.
    """
    size = len(text)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    key = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        key = key << _SYMBOL_BITS | padded[shift : shift + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(key)
        suffixes = suffixes[key_order]
        is_group_start = run_start_mask(key[key_order])
        order[rows] = suffixes
        rank[suffixes] = group_rank = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        key = group_rank[tied] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP of each sorted suffix with its predecessor, capped at ``max_lcp``.

    The result has an extra trailing 0. Level ``n`` of the breadth-first search holds intervals of
    suffixes with a common prefix of ``n`` symbols. Each is extended backwards by every preceding
    symbol. If a new interval's right boundary is unset, it is set to ``n`` and the interval is
    queued for the next level. Values are therefore assigned in increasing order, and boundaries
    still at ``max_lcp`` need no further work.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size) << 32

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        packed = np.sort(
            lf_mapping[concat_ranges(starts, widths)] | np.repeat(starts, widths)
        )
        rows = packed >> 32
        parents = packed.astype(np.uint32)
        run_starts = np.flatnonzero(run_start_mask(parents, first_column[rows]))
        ends = rows[np.append(run_starts[1:], len(rows)) - 1] + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts = rows[run_starts[unvisited]]
        ends = ends[unvisited]
        lcp[ends] = length
    return lcp


def repeat_start_mask(text: np.ndarray, length: int) -> np.ndarray:
    """Flag each position that starts a substring of ``length`` symbols also found elsewhere."""
    order = suffix_array(text)
    shares_prefix = bounded_lcp_array(text[order - 1], length) == length
    is_repeat = np.empty(len(text), bool)
    is_repeat[order] = shares_prefix[:-1] | shares_prefix[1:]
    return is_repeat
