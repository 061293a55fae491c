"""Re-Pair grammar compression of one shard of token ids, with random access.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). Each pass replaces all
pairs in the top frequency band instead of a single pair, so a shard needs only a few array passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelrank.llm.arrays import run_start_mask, lengths_to_offsets

GRAMMAR_COLUMNS = "alphabet BINARY, rules BINARY, rule_lengths BINARY, symbols BINARY"

# A rule takes as much storage as four symbols, so it only saves space from its fifth use.
MIN_PAIR_COUNT = 5

_BAND = 8
_MAX_UINT16_SYMBOLS = 2**16
_MIN_SAVINGS_RATIO = 0.02


def _symbol_dtype(num_symbols: int) -> str:
    return "<u2" if num_symbols <= _MAX_UINT16_SYMBOLS else "<u4"


def _lookup_pairs(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``candidates``, or 0 if it is not found.

    On a hash collision only the last candidate is found; the others are deferred to a later pass.
    """
    slot_bits = len(candidates).bit_length() + 4

    def hash_slots(keys: np.ndarray) -> np.ndarray:
        key_bits = 8 * keys.itemsize
        return keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - key_bits)) >> (
            key_bits - slot_bits
        )

    table = np.zeros(2**slot_bits, np.int32)
    table[hash_slots(candidates)] = np.arange(1, len(candidates) + 1)
    indices = table.take(hash_slots(pairs))
    indices *= np.insert(candidates, 0, 0).take(indices) == pairs
    return indices


def _select_non_overlapping(priority: np.ndarray) -> np.ndarray:
    """Return the positions to replace: local priority maxima, taking alternate positions in a run."""
    repeats = np.flatnonzero((priority[1:] == priority[:-1]) & (priority[1:] > 0)) + 1
    run_start = np.maximum.accumulate(
        repeats * run_start_mask(repeats - np.arange(len(repeats)))
    )
    padded = np.pad(priority, 1)
    padded[repeats[(repeats - run_start) % 2 == 0] + 1] = 0
    return np.flatnonzero((padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:]))


@dataclass(frozen=True)
class Grammar:
    """Token ids encoded as ``symbols``: terminals index ``alphabet``, higher values refer to ``rules``.

    Each rule is a pair of earlier symbols, and ``rule_lengths`` holds the number of ids it expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace frequent pairs with rules until savings are negligible or the symbol table is full."""
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        capacity = (
            _MAX_UINT16_SYMBOLS
            if len(alphabet) < _MAX_UINT16_SYMBOLS
            else 2 * len(alphabet)
        )
        dtype = np.uint32 if capacity == _MAX_UINT16_SYMBOLS else np.uint64
        symbols = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(alphabet), np.int64)

        min_count = len(ids)
        while len(symbols) > MIN_PAIR_COUNT and len(lengths) < capacity:
            pairs = symbols[:-1] * dtype(capacity) + symbols[1:]
            unique_pairs, counts = np.unique(pairs, return_counts=True)
            min_count = max(MIN_PAIR_COUNT, min(min_count, counts.max()) // _BAND)
            frequent = np.flatnonzero(counts >= min_count)
            by_count = frequent[np.argsort(counts[frequent], kind="stable")]
            candidates = unique_pairs[by_count[len(lengths) - capacity :]]

            priority = _lookup_pairs(pairs, candidates)
            positions = _select_non_overlapping(priority)
            pair_ids = priority[positions] - 1
            saves_space = (
                np.bincount(pair_ids, minlength=len(candidates)) >= MIN_PAIR_COUNT
            )
            positions = positions[saves_space[pair_ids]]
            pair_ids = pair_ids[saves_space[pair_ids]]
            symbols[positions] = (len(lengths) + np.cumsum(saves_space) - 1)[pair_ids]
            symbols = np.delete(symbols, positions + 1)

            new_rules = np.stack(
                np.divmod(candidates[saves_space], dtype(capacity)), axis=1
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if min_count == MIN_PAIR_COUNT and len(
                positions
            ) <= _MIN_SAVINGS_RATIO * len(symbols):
                break
        return cls(alphabet, rules, lengths[len(alphabet) :], symbols)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.rule_lengths])
        offsets = lengths_to_offsets(lengths.take(self.symbols))
        start = max(0, start)
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)

        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        symbols = self.symbols[first : last + 1]
        positions = offsets[first : last + 1] - start
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        decoded = np.empty(stop - start, self.symbols.dtype)
        while len(symbols):
            # A nonterminal written here is overwritten by its first terminal in a later iteration.
            decoded[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols.take(nonterminals) - np.int64(num_terminals)
            positions = positions.take(nonterminals)
            left = left_children.take(rule_ids)
            right = right_children.take(rule_ids)
            right_starts = positions + lengths.take(left)
            has_left = right_starts > 0
            has_right = right_starts < len(decoded)
            symbols = np.concatenate([left[has_left], right[has_right]])
            positions = np.concatenate([positions[has_left], right_starts[has_right]])
        return self.alphabet.astype(np.uint32).take(decoded)

    def to_columns(self) -> dict[str, bytes]:
        """Serialize to little-endian arrays: 16-bit for symbols and rules if they fit, otherwise 32-bit."""
        dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        return {
            "alphabet": self.alphabet.astype("<u4").tobytes(),
            "rules": self.rules.astype(dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype("<u4").tobytes(),
            "symbols": self.symbols.astype(dtype).tobytes(),
        }

    @classmethod
    def from_columns(cls, row: dict[str, bytes]) -> Grammar:
        """Deserialize a grammar from the output of :meth:`to_columns`."""
        alphabet, lengths = (
            np.frombuffer(row[name], "<u4") for name in ("alphabet", "rule_lengths")
        )
        dtype = _symbol_dtype(len(alphabet) + len(lengths))
        rules = np.frombuffer(row["rules"], dtype).reshape(-1, 2)
        return cls(alphabet, rules, lengths, np.frombuffer(row["symbols"], dtype))
