"""Count tokens under a unigram model, sharing computation across common prefixes.

The distinct pre-tokens of a batch form a trie. The best segmentation of a prefix does not depend on
the bytes that follow it, so the Viterbi forward pass runs over the trie nodes level by level, and
each pre-token takes its token count from its terminal node.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from reelrank.llm import arrays

# Bytes of text per batch. The pre-tokens of a batch share one trie.
TRIE_BYTES = 2**22

# Costs are fixed-point integers (millionths of a nat), so that ties compare exactly.
_COST_UNIT = 1e-6
_NO_PIECE_COST = 2**61
_FALLBACK_PENALTY = 10.0

# Vectorisation is not worth its overhead on trie levels with fewer words than this.
_NARROW_LEVEL_SIZE = 16


def read_pieces(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    A BPE model stores merge ranks instead; these are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        model.id_to_piece(i).replace("▁", " "): float(s) for i, s in zip(ids, scores)
    }


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte-level automaton with one state per piece prefix.

    State 0 is the empty prefix. ``edges[i]`` is the transition to state ``i + 1``, encoded as
    ``state * 256 + byte``. ``joined`` marks the byte pairs that are adjacent in at least one piece.
    """

    edges: pd.Index
    costs: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> UnigramModel:
        """Build a model from piece log-probabilities, with a penalised single-byte fallback."""
        fallback_score = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {piece.encode(): score for piece, score in pieces.items() if piece}
        edges: dict[int, int] = {}
        costs, joined = {}, np.zeros(2**16, bool)
        for piece, score in scores.items():
            state = 0
            for byte in piece:
                state = edges.setdefault(state * 256 + byte, len(edges) + 1)
            costs[state] = round(-score / _COST_UNIT)
        joined[[a * 256 + b for piece in scores for a, b in zip(piece, piece[1:])]] = (
            True
        )
        state_costs = [
            costs.get(state, _NO_PIECE_COST) for state in range(len(edges) + 1)
        ]
        return cls(pd.Index(list(edges)), np.array(state_costs), joined)

    def terminal_counts(self, words: arrays.Flat) -> np.ndarray:
        """Count the tokens in each word's best segmentation. Words must be sorted and distinct."""
        lengths = np.diff(words.offsets)
        result = np.zeros(len(lengths), np.int64)
        active = np.flatnonzero(lengths)
        nodes, depth = np.zeros(len(active), np.int64), 0
        # Partial piece matches, grouped by trie node: the automaton state, and the cost and token
        # count of the prefix before the match.
        node_offsets = np.array([0, 1])
        matches = np.zeros((3, 1), np.int64)
        while len(active) >= _NARROW_LEVEL_SIZE:
            byte = words.data[words.offsets[active] + depth]
            is_new_node = arrays.run_start_mask(nodes, byte)
            parents = nodes[is_new_node]
            byte = byte[is_new_node]
            nodes = np.cumsum(is_new_node) - 1

            fanout = np.diff(node_offsets)[parents]
            match_nodes = np.repeat(np.arange(len(fanout)), fanout)
            rows = arrays.concat_ranges(node_offsets[parents], fanout)
            states = (
                self.edges.get_indexer(matches[0, rows] * 256 + byte[match_nodes]) + 1
            )
            valid = np.flatnonzero(states)
            match_nodes = match_nodes[valid]
            matches = matches.take(rows[valid], axis=1)
            matches[0] = states[valid]

            # Every node has at least one match, because a single byte is always a piece.
            starts = np.flatnonzero(arrays.run_start_mask(match_nodes))
            costs = matches[1] + self.costs[matches[0]]
            min_costs = np.minimum.reduceat(costs, starts)
            counts = np.where(
                costs == min_costs[match_nodes], matches[2] + 1, _NO_PIECE_COST
            )
            counts = np.minimum.reduceat(counts, starts)
            matches = np.insert(
                matches, starts, [0 * min_costs, min_costs, counts], axis=1
            )
            node_offsets = np.append(starts + np.arange(len(starts)), matches.shape[1])

            depth += 1
            finished = lengths[active] == depth
            result[active[finished]] = counts[nodes[finished]]
            active = active[~finished]
            nodes = nodes[~finished]

        states = dict(zip(self.edges.tolist(), range(1, len(self.edges) + 1)))
        for word, node in zip(active, nodes):
            suffix = words.data[
                words.offsets[word] + depth : words.offsets[word + 1]
            ].tobytes()
            node_matches = matches[
                :, node_offsets[node] : node_offsets[node + 1]
            ].T.tolist()
            result[word] = self._follow_branch(suffix, node_matches, states)
        return result

    def _follow_branch(
        self, suffix: bytes, matches: list, transitions: dict[int, int]
    ) -> int:
        """Continue the forward pass over one word's remaining bytes and return its token count."""
        for byte in suffix:
            advanced = (
                (transitions.get(state * 256 + byte), cost, n)
                for state, cost, n in matches
            )
            matches = [candidate for candidate in advanced if candidate[0]]
            best = min(
                (cost + self.costs.item(state), n + 1) for state, cost, n in matches
            )
            matches.append((0, *best))
        return matches[-1][2]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_pretokens`` and ``n_tokens`` for each text."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        data, offsets = arrays.flatten(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = arrays.Flat(data, boundaries).to_binary().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        counts = np.empty(len(order), np.int64)
        counts[order] = self.terminal_counts(
            arrays.flatten(words.dictionary.take(order))
        )
        word_offsets = np.searchsorted(boundaries, offsets)
        token_offsets = arrays.lengths_to_offsets(
            counts.take(words.indices.to_numpy())
        )[word_offsets]
        columns = [np.diff(word_offsets), np.diff(token_offsets)]
        return pa.StructArray.from_arrays(columns, ["n_pretokens", "n_tokens"])


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens``, the length of each text's most likely segmentation, and ``n_pretokens``.

    A space is prepended to the text, as in SentencePiece. Pre-tokens are split only between bytes
    that are never adjacent in a piece, so the count equals that of segmenting the whole text at
    once, regardless of length. Ties go to the segmentation with the fewest tokens.

    Null and empty texts have zero tokens. Ids are ignored, duplicate rows are counted
    independently, and empty input gives empty output. No shuffle is needed. Existing ``n_tokens``
    and ``n_pretokens`` columns are overwritten; all other columns are preserved.
    """
    return_type = "STRUCT<n_pretokens: BIGINT, n_tokens: BIGINT>"
    counts_col = arrays.text_function(model.count, return_type, TRIE_BYTES)("text")
    fields = {name: col("n_tokens")[name] for name in ("n_pretokens", "n_tokens")}
    return docs.withColumn("n_tokens", counts_col).withColumns(fields)
