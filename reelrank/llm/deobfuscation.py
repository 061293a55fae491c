"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy channel model.

Each ambiguous character has a few candidates, each with a cost: keep it, substitute a look-alike
letter, or delete it. The Viterbi algorithm picks the candidates that minimize the channel cost
plus the surprisal under a character 5-gram model of the corpus. A path is only pruned in favor
of a cheaper one in the same state, so the result is optimal over the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reelrank.llm import arrays
from reelrank.llm.arrays import Flat
from reelrank.llm.expressions import valid_utf8_text
from reelrank.llm.tallies import sum_batch_counts

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

# Channel costs in nats. Doubled letters are ordinary spelling; longer runs are not.
_SUBSTITUTION_COST = 0.5
_DROP_FROM_PAIR_COST = 8.0
_KEEP_IN_RUN_COST = 3.0
_KEEP_SEPARATOR_COST = 5.0
# The first or last letter of a spaced-out word may be a separate word, as in "a l o s e r".
_KEEP_OUTER_SEPARATOR_COST = 2.0
# Any other gap may have been inserted into a word. For a space, this is more likely the fewer
# letters it separates.
_DROP_PUNCTUATION_COST = 3.0
_DROP_SPACE_COST_PER_LETTER = 2.4

# Maximum number of separators in an inserted gap and, if the gap contains a space, maximum combined
# number of letters on its two sides. Longer fragments are treated as separate words.
_MAX_GAP_SEPARATORS = 4
_MAX_SPACED_LETTERS = 8

# Four identical letters fill the context. Keeping a fifth adds cost without changing the state,
# while dropping it is free, so the best path never needs a longer run than this.
_MAX_REPEAT_LENGTH = 5

# Segments up to this length are decoded as a vectorized batch; the few longer ones individually.
_MAX_LOCKSTEP_LENGTH = 48

_ORDER, _CLASS_BITS = 5, 6
_NUM_CLASSES = 2**_CLASS_BITS
_NUM_CONTEXTS = _NUM_CLASSES ** (_ORDER - 1)

# N-grams are counted in 2**_SLOT_BITS hash slots. A context outweighs the next shorter one once it
# has been seen about _PRIOR_STRENGTH times.
_SLOT_BITS = 21
_PRIOR_STRENGTH = 8.0

# Per-character probability floor, so a word is not rewritten just because the model has not seen it.
_MIN_PROBABILITY = 1e-3

_SPACE, _DIGIT, _MARK, _SYMBOL, _FIRST_LETTER = range(5)
_NO_CHAR = -1
_END_PADDING = b"\n" * (_ORDER - 1)


def _build_class_table() -> np.ndarray:
    """Map the first 65,536 code points to character classes. Letters outside a-z share classes."""
    points = np.arange(2**16, dtype=np.uint32)
    characters = points.view("U1")
    first_shared_class = _FIRST_LETTER + 26
    table = np.full(len(points), _SYMBOL, np.uint8)
    is_alpha = np.strings.isalpha(characters)
    table[is_alpha] = first_shared_class + points[is_alpha] % (
        _NUM_CLASSES - first_shared_class
    )
    table[ord("a") : ord("z") + 1] = np.arange(_FIRST_LETTER, first_shared_class)
    table[np.strings.isspace(characters)] = _SPACE
    table[np.strings.isdigit(characters)] = _DIGIT
    table[list(b".,;:?!")] = _MARK
    return table


_CHAR_CLASS_TABLE = _build_class_table()
_LEET_TO_LETTERS = np.array(
    [
        list(LEET_SUBSTITUTIONS.get(chr(point), "").encode().ljust(2, b"\0"))
        for point in range(128)
    ]
)
_IS_LEET_CHAR = _LEET_TO_LETTERS[:, 0] > 0
_IS_SEPARATOR = np.isin(np.arange(128), list(SEPARATORS.encode()))


def _char_classes(points: np.ndarray) -> np.ndarray:
    return _CHAR_CLASS_TABLE.take(points, mode="clip")


def is_letter(points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters."""
    return _char_classes(points) >= _FIRST_LETTER


def to_code_points(texts: pa.Array) -> Flat:
    """Convert texts to lowercase code points, padded with newlines so no context spans two texts."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = arrays.flatten(lowered, after=_END_PADDING).data.tobytes().decode()
    offsets = arrays.lengths_to_offsets(
        pc.utf8_length(lowered).to_numpy() + len(_END_PADDING)
    )
    return Flat(np.frombuffer(joined.encode("utf-32-le"), "<i4"), offsets)


def to_strings(texts: Flat) -> pa.Array:
    """Convert the output of :func:`to_code_points` back to strings, stripping the padding."""
    joined = texts.data.tobytes().decode("utf-32-le")
    offsets = texts.offsets.tolist()
    return pa.array(
        [joined[a : b - len(_END_PADDING)] for a, b in zip(offsets, offsets[1:])],
        pa.string(),
    )


def _word_char_masks(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the letters and of the leetspeak characters that may represent a letter."""
    is_alpha = is_letter(points)
    is_leet = _IS_LEET_CHAR.take(points, mode="clip")
    return is_alpha, is_leet & ((points != ord("!")) | np.roll(is_alpha, -1))


class _CollapsedText(NamedTuple):
    """The code ``points`` to decode, with ``shown`` masking the original characters they include.

    A multi-separator gap collapses to one code point and is kept or dropped as a whole.
    """

    points: np.ndarray
    shown: np.ndarray
    gap_starts: np.ndarray
    gap_lengths: np.ndarray


def _collapse_text(points: np.ndarray) -> _CollapsedText:
    is_alpha, is_leet = _word_char_masks(points)
    in_word = is_alpha | is_leet
    is_separator = _IS_SEPARATOR.take(points, mode="clip")
    starts, last_indices = arrays.find_true_runs(
        is_separator & np.roll(is_separator, -1)
    )
    is_gap = (
        (last_indices - starts < _MAX_GAP_SEPARATORS)
        & in_word[starts - 1]
        & in_word[last_indices + 1]
    )
    starts, lengths = starts[is_gap], (last_indices - starts + 1)[is_gap]
    keep_mask = np.ones(len(points), bool)
    collapsed = points.copy()
    keep_mask[arrays.concat_ranges(starts + 1, lengths - 1)] = False
    collapsed[
        starts.repeat(lengths)[
            points[arrays.concat_ranges(starts, lengths)] == ord(" ")
        ]
    ] = ord(" ")

    run_starts, run_ends = arrays.find_true_runs(
        (points == np.roll(points, 1)) & is_alpha
    )
    excess = np.maximum(run_ends - run_starts - _MAX_REPEAT_LENGTH, 0)
    keep_mask[arrays.concat_ranges(run_ends - excess, excess)] = False
    return _CollapsedText(collapsed[keep_mask], keep_mask, starts, lengths)


def _separator_drop_costs(
    points: np.ndarray, is_alpha: np.ndarray, in_word: np.ndarray
) -> np.ndarray:
    """Return the cost of dropping each separator between two letters, and infinity elsewhere."""
    starts, ends = arrays.find_true_runs(in_word)
    gaps = ends[:-1]
    letter_counts = ends[1:] - starts[:-1] - 1
    is_space = points[gaps] == ord(" ")
    can_drop = (
        is_alpha[gaps - 1]
        & is_alpha[gaps + 1]
        & _IS_SEPARATOR.take(points[gaps], mode="clip")
    )
    can_drop &= ~is_space | (letter_counts <= _MAX_SPACED_LETTERS)
    costs = np.full(len(points), np.inf, np.float32)
    gap_costs = np.where(
        is_space, _DROP_SPACE_COST_PER_LETTER * letter_counts, _DROP_PUNCTUATION_COST
    )
    costs[gaps[can_drop]] = gap_costs[can_drop]
    return costs


def _build_lattice(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to decode, with four candidates and their costs for each.

    These are the ambiguous positions and the following positions whose context includes them.
    """
    is_alpha, is_leet = _word_char_masks(points)
    in_word = is_alpha | is_leet
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_spacer = (
        _IS_SEPARATOR.take(points, mode="clip")
        & np.roll(is_isolated, 1)
        & np.roll(is_isolated, -1)
    )
    is_spacer &= np.roll(is_spacer, 2) | np.roll(is_spacer, -2)

    # Only substitute next to a letter or within a spaced-out word, so plain numbers are preserved.
    starts, ends = arrays.find_true_runs(is_leet)
    is_standalone = ~(
        is_alpha[starts - 1] | is_alpha[ends] | is_spacer[starts - 1] | is_spacer[ends]
    )
    is_leet[
        arrays.concat_ranges(starts[is_standalone], (ends - starts)[is_standalone])
    ] = False
    is_repeat = (points == np.roll(points, 1)) & (is_alpha | is_leet)

    gap_costs = _separator_drop_costs(points, is_alpha, in_word)
    is_ambiguous = is_leet | is_spacer | is_repeat | np.isfinite(gap_costs)
    positions = np.flatnonzero(
        np.any([np.roll(is_ambiguous, shift) for shift in range(_ORDER)], axis=0)
    )
    in_long_run = (is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[
        positions
    ]
    is_inner = (np.roll(is_spacer, 2) & np.roll(is_spacer, -2))[positions]
    observed = points[positions]
    is_spacer = is_spacer[positions]
    substitutes = _LEET_TO_LETTERS[observed * is_leet[positions]]
    keep_costs = (
        _KEEP_IN_RUN_COST * in_long_run
        + np.where(is_inner, _KEEP_SEPARATOR_COST, _KEEP_OUTER_SEPARATOR_COST)
        * is_spacer
    )
    substitution_costs = np.where(
        substitutes > 0, keep_costs[:, None] + _SUBSTITUTION_COST, np.inf
    )
    drop_costs = np.select(
        [in_long_run | is_spacer, is_repeat[positions]],
        [0.0, _DROP_FROM_PAIR_COST],
        gap_costs[positions],
    )
    candidates = np.vstack(
        [observed, substitutes.T, np.full(len(positions), _NO_CHAR)], dtype=np.int32
    )
    return (
        positions,
        candidates.T,
        np.vstack([keep_costs, substitution_costs.T, drop_costs]).T,
    )


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first lowest-cost row for each distinct key, in key order."""
    order = np.argsort(keys, kind="stable")
    is_group_start = arrays.run_start_mask(keys[order])
    group_ids = np.cumsum(is_group_start) - 1
    min_costs = np.minimum.reduceat(costs[order], np.flatnonzero(is_group_start))
    best = np.flatnonzero(costs[order] == min_costs[group_ids])
    return order[best[arrays.run_start_mask(group_ids[best])]]


def _viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    context: int,
    surprisal: Callable[[int], float],
) -> list[int]:
    """Return the candidates on the lowest-cost path through one lattice segment of any length."""
    paths = {context: (0.0, ())}
    for step in zip(
        candidates.tolist(), _char_classes(candidates).tolist(), costs.tolist()
    ):
        next_paths = {}
        arcs = [arc for arc in zip(*step) if arc[2] < math.inf]
        for (context, (total, backpointer)), (candidate, char_class, cost) in product(
            paths.items(), arcs
        ):
            total += cost
            if candidate != _NO_CHAR:
                ngram = context * _NUM_CLASSES + char_class
                total = total + surprisal(ngram)
                context = ngram % _NUM_CONTEXTS
            if context not in next_paths or total < next_paths[context][0]:
                next_paths[context] = total, (candidate, backpointer)
        paths = next_paths
    decoded, (_, backpointer) = [], min(paths.values(), key=lambda path: path[0])
    while backpointer:
        candidate, backpointer = backpointer
        decoded.append(candidate)
    return decoded[::-1]


def _hash_slots(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the hash slot of the last ``length`` classes of each packed n-gram."""
    keys = ((ngrams & (_NUM_CLASSES**length - 1)) + _NUM_CLASSES**length).astype(
        np.uint64
    )
    return (keys * arrays.ODD_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class CharNgramModel:
    """Character language model with ``counts`` of all n-grams up to order five, indexed by hash slot."""

    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharNgramModel:
        """Count all n-grams in the ``text`` column. Empty input yields a uniform model."""

        def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(2**_SLOT_BITS, np.int64)
            for chunk in arrays.split_batches([batch]):
                classes = _char_classes(to_code_points(chunk["text"]).data).astype(
                    np.uint32
                )
                packed = sum(
                    np.roll(classes, n) << _CLASS_BITS * n for n in range(_ORDER)
                )
                ngrams, frequencies = np.unique(packed, return_counts=True)
                for length in range(_ORDER + 1):
                    np.add.at(counts, _hash_slots(ngrams, length), frequencies)
            return counts

        return cls(
            sum_batch_counts(
                docs.select(valid_utf8_text()), 2**_SLOT_BITS, count_ngrams
            ).astype(np.float32)
        )

    def surprisal(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the surprisal in nats of each class, given its packed context of four classes."""
        inverse, ngrams = pd.factorize(contexts * _NUM_CLASSES + classes)
        probs = np.full(len(ngrams), 1 / _NUM_CLASSES)
        for length in range(_ORDER):
            context_counts = self.counts[_hash_slots(ngrams // _NUM_CLASSES, length)]
            ngram_counts = np.minimum(
                self.counts[_hash_slots(ngrams, length + 1)], context_counts
            )
            probs = (ngram_counts + _PRIOR_STRENGTH * probs) / (
                context_counts + _PRIOR_STRENGTH
            )
        return -np.log(np.minimum(probs + _MIN_PROBABILITY, 1))[inverse]

    def _surprisal_of(self, ngram: int) -> float:
        """Compute :meth:`surprisal` for a single packed n-gram, avoiding array overhead."""

        def get_count(ngram: int, length: int) -> float:
            key = ngram % _NUM_CLASSES**length + _NUM_CLASSES**length
            hashed = key * int(arrays.ODD_MULTIPLIER) % 2**64
            return self.counts.item(hashed >> (64 - _SLOT_BITS))

        prob = 1 / _NUM_CLASSES
        for length in range(_ORDER):
            context_count = get_count(ngram // _NUM_CLASSES, length)
            prob = (
                min(get_count(ngram, length + 1), context_count)
                + _PRIOR_STRENGTH * prob
            ) / (context_count + _PRIOR_STRENGTH)
        return -math.log(min(prob + _MIN_PROBABILITY, 1))

    def decode(self, texts: pa.Array) -> Flat:
        """Return the most likely deobfuscation of each text, in the format of :func:`to_code_points`."""
        points, offsets = to_code_points(texts)
        collapsed, keep_mask, gap_starts, gap_lengths = _collapse_text(points)
        decoded = np.full_like(points, _NO_CHAR)
        decoded[keep_mask] = self._best_path(collapsed)
        is_gap_kept = decoded[gap_starts] != _NO_CHAR
        gap_positions = arrays.concat_ranges(
            gap_starts[is_gap_kept], gap_lengths[is_gap_kept]
        )
        decoded[gap_positions] = points[gap_positions]
        dropped = np.flatnonzero(decoded == _NO_CHAR)
        return Flat(
            np.delete(decoded, dropped), offsets - np.searchsorted(dropped, offsets)
        )

    def _best_path(self, points: np.ndarray) -> np.ndarray:
        """Return the candidate chosen for each code point on the lowest-cost path.

        All paths converge to one state after four unambiguous characters, so the segments between
        such positions can be decoded independently.
        """
        positions, candidates, costs = _build_lattice(points)
        ambiguous_rows = np.flatnonzero(
            np.isfinite(costs[:, 1]) | np.isfinite(costs[:, 3])
        )
        starts = ambiguous_rows[
            np.diff(positions[ambiguous_rows], prepend=-_ORDER) >= _ORDER
        ]
        ends = np.append(starts, len(positions))[1:]
        lags = np.arange(_ORDER - 1)
        needs_decoding = np.logical_or.reduceat(
            self._may_pay(points, positions, costs), starts
        )
        starts = starts[needs_decoding]
        ends = ends[needs_decoding]
        contexts = (
            _char_classes(points[positions[starts, None] - 1 - lags])
            @ _NUM_CLASSES**lags
        )

        decoded = points.copy()
        is_short = ends - starts <= _MAX_LOCKSTEP_LENGTH
        short_segments = starts[is_short], ends[is_short], contexts[is_short]
        decoded[positions] = self._walk_together(candidates, costs, *short_segments)
        surprisal = lru_cache(2**16)(self._surprisal_of)
        for start, end, context in zip(
            starts[~is_short], ends[~is_short], contexts[~is_short].tolist()
        ):
            rows = slice(start, end)
            decoded[positions[rows]] = _viterbi_decode(
                candidates[rows], costs[rows], context, surprisal
            )
        return decoded

    def _may_pay(
        self, points: np.ndarray, positions: np.ndarray, costs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions where an edit costs less than its maximum possible savings.

        The savings are bounded by the surprisal of the position and the next four. If no edit in a
        segment passes this check, the original text is already the best path for that segment.
        """
        classes = _char_classes(points).astype(np.int32)
        contexts = sum(
            classes[positions - 1 - n] << _CLASS_BITS * n for n in range(_ORDER - 1)
        )
        cum_surprisal = np.append(
            0, self.surprisal(contexts, classes[positions]).cumsum()
        )
        max_savings = (
            cum_surprisal.take(np.arange(len(positions)) + _ORDER, mode="clip")
            - cum_surprisal[:-1]
        )
        return np.minimum(costs[:, 1], costs[:, 3]) < costs[:, 0] + max_savings

    def _walk_together(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        rows: np.ndarray,
        ends: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorized :func:`_viterbi_decode` over many lattice segments in lockstep."""
        is_allowed = np.isfinite(costs)
        is_segment_end = np.zeros(len(costs), bool)
        is_segment_end[ends - 1] = True
        totals = np.zeros(len(rows))
        active, steps = np.arange(len(rows)), []
        while len(active):
            parents, choices = np.nonzero(is_allowed[rows[active]])
            parents = active[parents]
            rows, contexts = rows[parents], contexts[parents]
            chars = candidates[rows, choices]
            classes = _char_classes(chars)
            is_emitted = chars != _NO_CHAR
            surprisal = is_emitted * self.surprisal(contexts, classes)
            totals = totals[parents] + costs[rows, choices] + surprisal
            contexts = np.where(
                is_emitted,
                (contexts * _NUM_CLASSES + classes) & (_NUM_CONTEXTS - 1),
                contexts,
            )
            # Keep the cheapest path per context, or the cheapest overall at the end of a segment.
            best = _argmin_by_key(
                rows * _NUM_CONTEXTS + contexts * ~is_segment_end[rows], totals
            )
            rows = rows[best]
            contexts = contexts[best]
            totals = totals[best]
            steps.append((rows, chars[best], parents[best]))
            active = np.flatnonzero(~is_segment_end[rows])
            rows = rows + 1

        decoded = candidates[:, 0].copy()
        best_paths = np.empty(0, np.int64)
        for rows, chars, parents in reversed(steps):
            best_paths = np.concatenate(
                [best_paths, np.flatnonzero(is_segment_end[rows])]
            )
            decoded[rows[best_paths]] = chars[best_paths]
            best_paths = parents[best_paths]
        return decoded

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text. Null yields an empty string."""

        def restore(texts: pa.Array) -> pa.Array:
            return to_strings(self.decode(texts))

        return arrays.text_function(restore, "STRING")(text)
