"""Per-task top-k search over a block of probes and a block of items."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cache, partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.matrices import positions_within_runs, to_matrix
from reelrank.search.metrics import Metric

# Shape of one matrix product and number of matches per batch. These bound task memory usage.
PROBES_PER_CHUNK = 256
ITEMS_PER_CHUNK = 2048
_MATCHES_PER_BATCH = 65_536

# Maximum probes and approximate matches that the streaming kernel searches and merges at a time.
_PROBES_PER_SLICE = 1024
_MATCHES_PER_SLICE = 16_384

# Products of terms up to this magnitude cannot overflow float32.
_SINGLE_PRECISION_RANGE = 1e15

_Pairs = tuple[np.ndarray, np.ndarray]
_Estimates = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_chunk_grid(num_rows: int, num_columns: int) -> Iterator[tuple[slice, slice]]:
    """Yield row and column slices that cover a matrix in chunks of bounded size."""
    for row in range(0, num_rows, PROBES_PER_CHUNK):
        for column in range(0, num_columns, ITEMS_PER_CHUNK):
            yield slice(row, row + PROBES_PER_CHUNK), slice(
                column, column + ITEMS_PER_CHUNK
            )


def _kth_smallest_upper_bound(estimates: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value, or inf if it has fewer values.

    Uses the k-th smallest of the minima of disjoint column groups, which avoids a full sort.
    """
    num_rows, width = estimates.shape
    groups = min(width, max(128, 4 * k.max()))
    minima = np.sort(
        estimates[:, : width - width % groups].reshape(num_rows, -1, groups).min(axis=1)
    )
    return np.where(
        k <= groups, minima[np.arange(num_rows), np.minimum(k, groups) - 1], np.inf
    )


def _iter_chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + ITEMS_PER_CHUNK)
        for start in range(0, count, ITEMS_PER_CHUNK)
    )


def _apply_in_chunks(
    function: Callable[..., np.ndarray], *matrices: np.ndarray
) -> np.ndarray:
    """Apply a function to row-aligned matrices in chunks to keep temporary arrays small."""
    chunks = _iter_chunk_slices(max(1, len(matrices[0])))
    return np.concatenate(
        [function(*(matrix[rows] for matrix in matrices)) for rows in chunks]
    )


class _ItemBlock:
    """A block of items sorted by cell, with duplicate vectors adjacent and ordered by id.

    Vectors keep their storage dtype and are only upcast to float64 one chunk at a time.
    """

    def __init__(self, items: pa.Table, metric: Metric) -> None:
        chunks = [chunk.flatten().to_numpy() for chunk in items["embedding"].chunks]
        vectors = np.concatenate(chunks).reshape(len(items), -1)
        bits = vectors.view(np.uint32)
        hash_weights = np.random.default_rng(0).integers(
            2**63, size=bits.shape[1], dtype=np.uint64
        )
        id_rank = pc.rank(items["item"]).to_numpy()
        cell = (
            items["cell"].to_numpy()
            if "cell" in items.column_names
            else np.zeros(len(items))
        )
        # The hash only makes duplicates adjacent. Adjacent rows are then compared for equality.
        order = np.lexsort(
            (id_rank, _apply_in_chunks(lambda rows: rows @ hash_weights, bits), cell)
        )
        del bits
        vectors = vectors[order]
        differs = _apply_in_chunks(
            lambda a, b: (a != b).any(axis=1), vectors[1:], vectors[:-1]
        )
        duplicate_group = np.append(0, differs.cumsum())
        self.table = items.drop_columns("embedding").take(order)
        self.vectors = vectors
        self.copy_group = duplicate_group
        self.id_rank = id_rank[order]
        self.cell = cell[order]

        max_norm = _apply_in_chunks(
            lambda rows: np.linalg.norm(rows.astype(float), axis=1), vectors
        ).max()
        self._item_terms = partial(metric.item_terms, longest=max_norm)
        self._narrow_terms = np.empty((len(vectors), vectors.shape[1] + 1), np.float32)
        self.largest_term = 0.0
        for columns in _iter_chunk_slices(len(vectors)):
            terms = self.terms(columns, precise=True)
            self.largest_term = max(self.largest_term, np.abs(terms).max())
            if self.largest_term <= _SINGLE_PRECISION_RANGE:
                self._narrow_terms[columns] = terms

    def terms(self, columns: slice, precise: bool) -> np.ndarray:
        """Return the metric terms for a slice of items: float64 if ``precise``, else float32."""
        if precise:
            return self._item_terms(self.vectors[columns].astype(float))
        return self._narrow_terms[columns]

    def slabs(self, probes: pa.Table) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield probe rows and item slices to compare, limited to the probes' ``cells`` if given.

        Each probe's first cell is scanned first, since good early matches prune most later ones.
        """
        rows = np.arange(len(probes))
        if "cells" not in probes.column_names:
            yield from self._visit(rows, np.zeros(len(probes)))
            return
        cell_lists = probes["cells"].combine_chunks()
        rows = rows.repeat(cell_lists.value_lengths())
        cells = cell_lists.flatten().to_numpy()
        is_first = positions_within_runs(rows) == 0
        yield from self._visit(rows[is_first], cells[is_first])
        yield from self._visit(rows[~is_first], cells[~is_first])

    def _visit(
        self, rows: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        order = np.argsort(cells, kind="stable")
        unique_cells, offsets = np.unique(cells[order], return_index=True)
        for cell, probe_rows in zip(unique_cells, np.split(rows[order], offsets[1:])):
            start, stop = np.searchsorted(
                self.cell, np.array([cell, cell + 1], self.cell.dtype)
            )
            for chunk_start in range(start, stop, ITEMS_PER_CHUNK):
                columns = slice(chunk_start, min(chunk_start + ITEMS_PER_CHUNK, stop))
                chunk_rows = (
                    PROBES_PER_CHUNK * ITEMS_PER_CHUNK // (columns.stop - columns.start)
                )
                for row in range(0, len(probe_rows), chunk_rows):
                    yield probe_rows[row : row + chunk_rows], columns


class _CandidateFilter:
    """Prunes pairs by estimated cost, keeping any that rounding error could have misranked.

    ``cut`` holds each probe's threshold: the highest estimate that may still be in its top k.
    """

    def __init__(
        self, terms: np.ndarray, k: np.ndarray, tie_width: float, precise: bool
    ) -> None:
        float_info = np.finfo(np.float64 if precise else np.float32)
        self.dtype = float_info.dtype
        self.wanted = k
        self._precise = precise
        self.cut = np.full(len(terms), float_info.max)
        # A product's rounding error grows with the probe's squared norm and with the cost itself.
        self._rounding = 10 * (terms.shape[1] + 2) * float(float_info.eps)
        underflow = float_info.tiny / float_info.eps
        self._slack = (
            self._rounding * np.square(terms).sum(axis=1) + tie_width + underflow
        )

    @property
    def undecided(self) -> np.ndarray:
        """Indices of probes skipped because float32 cannot distinguish their candidates."""
        return np.flatnonzero(self.cut == -np.inf)

    def tighten(self, rows: np.ndarray, kth_best: np.ndarray) -> None:
        """Lower the thresholds of probes known to have k items estimated at most ``kth_best``."""
        bound = kth_best + self._rounding * np.abs(kth_best) + self._slack[rows]
        self.cut[rows] = np.minimum(self.cut[rows], bound)

    def pass_slab(
        self, rows: np.ndarray, estimates: np.ndarray, duplicate_group: np.ndarray
    ) -> _Pairs:
        """Filter one chunk of estimates and return the row and column indices of its candidates."""
        k = self.wanted[rows]
        is_candidate = estimates <= self.cut[rows, None]
        if has_excess := np.count_nonzero(is_candidate) > k.sum():
            self.tighten(rows, _kth_smallest_upper_bound(estimates, k))
            is_candidate = estimates <= self.cut[rows, None]
        row, column = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        # Among duplicate vectors, only the k with the lowest ids can be in the top k.
        eligible = positions_within_runs(row, duplicate_group[column]) < k[row]
        if has_excess and not self._precise:
            too_many = np.bincount(row[eligible], minlength=len(rows)) > 4 * k + 32
            self.cut[rows[too_many]] = -np.inf
            eligible &= ~too_many[row]
        return row[eligible], column[eligible]

    def pass_together(self, candidates: list[_Estimates]) -> _Estimates:
        """Merge candidates from several chunks and prune by each probe's k-th best estimate."""
        row, column, estimate = map(np.concatenate, zip(*candidates))
        indices = np.flatnonzero(estimate <= self.cut[row])
        indices = indices[np.lexsort((estimate[indices], row[indices]))]
        kth = indices[
            positions_within_runs(row[indices]) == self.wanted[row[indices]] - 1
        ]
        self.tighten(row[kth], estimate[kth])
        selected = indices[estimate[indices] <= self.cut[row[indices]]]
        return row[selected], column[selected], estimate[selected]


class _ExcludedPairs:
    """Pairs excluded because the probe lists the item in its ``hidden`` column."""

    def __init__(self, probes: pa.Table, items: _ItemBlock) -> None:
        hidden_ids = probes["hidden"].combine_chunks()
        item_ids = items.table["item"].combine_chunks()
        columns = pc.index_in(hidden_ids.flatten(), item_ids).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        rows = np.arange(len(hidden_ids)).repeat(
            hidden_ids.value_lengths().fill_null(0)
        )
        self._rows = rows[order]
        self._columns = columns[order]

    def mask(self, estimates: np.ndarray, rows: np.ndarray, columns: slice) -> None:
        """Set a chunk's excluded estimates to inf in place. ``rows`` must be sorted ascending."""
        in_chunk = slice(*np.searchsorted(self._columns, [columns.start, columns.stop]))
        row = np.minimum(np.searchsorted(rows, self._rows[in_chunk]), len(rows) - 1)
        present = rows[row] == self._rows[in_chunk]
        estimates[row[present], self._columns[in_chunk][present] - columns.start] = (
            np.inf
        )


def _estimate_lower_bounds(
    unit_terms: np.ndarray, item_terms: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each probe's estimates, using the items' bounding sphere.

    Few learned vectors have a large enough norm to rank by dot product, so this prunes most cells.
    """
    centroid = item_terms.mean(axis=0)
    return unit_terms @ centroid - np.linalg.norm(item_terms - centroid, axis=1).max()


def _select_candidate_pairs(
    probes: pa.Table, items: _ItemBlock, metric: Metric, precise: bool = False
) -> _Pairs:
    """Return the probe and item row indices of all pairs that may be in their probe's top ``k``.

    Costs are estimated with float32 matrix products. Probes left with too many ambiguous
    candidates are retried in float64.
    """
    terms = metric.probe_terms(to_matrix(probes["embedding"]))
    precise |= max(items.largest_term, np.abs(terms).max()) > _SINGLE_PRECISION_RANGE
    pruner = _CandidateFilter(terms, probes["k"].to_numpy(), metric.tie_width, precise)
    if "ceiling" in probes.column_names:
        pruner.tighten(
            np.arange(len(terms)), metric.estimates(probes["ceiling"].to_numpy(), terms)
        )
    terms = terms.astype(pruner.dtype)

    excluded = (
        _ExcludedPairs(probes, items) if "hidden" in probes.column_names else None
    )
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0, pruner.dtype))]
    num_buffered = 0
    buffer_limit = 2 * _MATCHES_PER_BATCH
    for rows, columns in items.slabs(probes):
        item_terms = items.terms(columns, precise)
        if metric.kind == "dot":
            rows = rows[
                _estimate_lower_bounds(terms[rows], item_terms) <= pruner.cut[rows]
            ]
            if not len(rows):
                continue
        estimates = terms[rows] @ item_terms.T
        if "as_of" in probes.column_names:
            as_of = probes["as_of"].take(rows).to_numpy()
            estimates[as_of[:, None] <= items.table["since"][columns].to_numpy()] = (
                np.inf
            )
        if excluded:
            excluded.mask(estimates, rows, columns)
        row, column = pruner.pass_slab(rows, estimates, items.copy_group[columns])
        candidates.append((rows[row], columns.start + column, estimates[row, column]))
        if (num_buffered := num_buffered + len(row)) > buffer_limit:
            candidates = [pruner.pass_together(candidates)]
            num_buffered = len(candidates[0][0])
            buffer_limit = max(buffer_limit, 2 * num_buffered)
    row, column, _ = pruner.pass_together(candidates)

    if len(to_retry := pruner.undecided):
        retry_rows, retry_columns = _select_candidate_pairs(
            probes.take(to_retry), items, metric, precise=True
        )
        return np.append(row, to_retry[retry_rows]), np.append(column, retry_columns)
    return row, column


def _compute_top_k_matches(
    probes: pa.Table, items: _ItemBlock, metric: Metric
) -> pa.Table:
    row, column = _select_candidate_pairs(probes, items, metric)
    vectors = to_matrix(probes["embedding"])
    chunks = np.array_split(np.arange(len(row)), 1 + len(row) // ITEMS_PER_CHUNK)
    vector_pairs = (
        (vectors[row[idx]], items.vectors[column[idx]].astype(float)) for idx in chunks
    )
    scores = [metric.measure(*pair) for pair in vector_pairs]
    values = {
        name: np.concatenate([chunk[name] for chunk in scores]) for name in scores[0]
    }
    order = np.lexsort((items.id_rank[column], values["cost"], row))
    top_k = order[
        positions_within_runs(row[order]) < probes["k"].to_numpy()[row[order]]
    ]
    return pa.table(
        {
            "probe": probes["probe"].take(row[top_k]),
            "k": probes["k"].take(row[top_k]),
            "item": items.table["item"].take(column[top_k]),
            **{
                name: pa.array(value[top_k], from_pandas=True)
                for name, value in values.items()
            },
        }
    )


def _split_probes_by_load(
    probes: pa.Table, loads: np.ndarray, target_load: int
) -> list[pa.Table]:
    """Split probes into consecutive slices whose ``loads`` each sum to about ``target_load``."""
    starts, lengths = np.unique(
        loads.cumsum() // target_load, return_index=True, return_counts=True
    )[1:]
    return [probes.slice(start, length) for start, length in zip(starts, lengths)]


def _search(
    probes: pa.Table, get_items: Callable[[Metric], _ItemBlock], metric: Metric
) -> pa.Table:
    if "measure" in probes.column_names:
        metric_kinds, probes = probes["measure"], probes.drop_columns("measure")
        return pa.concat_tables(
            _search(
                probes.filter(pc.equal(metric_kinds, kind)),
                get_items,
                replace(metric, kind=kind),
            )
            for kind in metric_kinds.unique().to_pylist()
        )
    items, probes = get_items(metric), probes.sort_by("k")
    match_counts = np.minimum(probes["k"].to_numpy(), len(items.vectors))
    batches = _split_probes_by_load(probes, match_counts, _MATCHES_PER_BATCH)
    return pa.concat_tables(
        _compute_top_k_matches(batch, items, metric) for batch in batches
    )


def best_matches(probes: pa.Table, items: pa.Table, metric: Metric) -> pa.Table:
    """Return the ``k`` lowest-cost items for each probe, breaking ties by lower ``item``.

    Candidates are selected with matrix products and then scored exactly. Probes with ``as_of``
    only match items with a smaller ``since``. A probe's ``hidden`` items are excluded, and its
    ``measure``, if present, overrides the metric kind. Both tables must be non-empty.
    """
    return _search(probes, partial(_ItemBlock, items), metric)


def keep_top_k(matches: pa.Table) -> pa.Table:
    """Reduce the matches from several item blocks to the top ``k`` per probe."""
    keys = matches.select(["probe", "cost", "item"]).flatten()
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    ranks = positions_within_runs(
        *(column.to_numpy()[order] for column in keys.columns[:-2])
    )
    return matches.take(order[ranks < matches["k"].to_numpy()[order]])


class _TopKState(NamedTuple):
    """Each probe's running top-k ``matches``, sorted and stored without the probe columns."""

    matches: pa.Table
    lengths: np.ndarray

    def of(self, probes: pa.Table) -> pa.Table:
        """Return the matches with their ``probe`` and ``k`` columns restored."""
        probe_columns = probes.select(["probe", "k"]).take(
            np.arange(len(probes)).repeat(self.lengths)
        )
        return self.matches.add_column(0, "k", probe_columns["k"]).add_column(
            0, "probe", probe_columns["probe"]
        )

    def ceilings(self, probes: pa.Table) -> np.ndarray:
        """Return the highest cost that can enter each probe's top k, or inf if it is not full."""
        is_full = self.lengths >= np.maximum(1, probes["k"].to_numpy())
        max_costs = np.full(len(probes), np.inf)
        max_costs[is_full] = self.matches["cost"].to_numpy()[
            self.lengths.cumsum()[is_full] - 1
        ]
        return max_costs


def _update_top_k(
    state: _TopKState | None,
    probes: pa.Table,
    get_items: Callable[[Metric], _ItemBlock],
    metric: Metric,
) -> _TopKState:
    """Search another item block and return the updated top-k state."""
    indexed = probes.drop_columns("probe").append_column(
        "probe", pa.array(np.arange(len(probes)))
    )
    if state is None:
        matches = _search(indexed, get_items, metric).sort_by("probe")
    else:
        bounded = indexed.append_column("ceiling", pa.array(state.ceilings(indexed)))
        matches = keep_top_k(
            pa.concat_tables([state.of(indexed), _search(bounded, get_items, metric)])
        )
    lengths = np.bincount(matches["probe"].to_numpy(), minlength=len(probes))
    return _TopKState(matches.drop_columns(["probe", "k"]), lengths)


def sweep_best(
    probes: pa.Table, blocks: Iterable[pa.Table], metric: Metric
) -> Iterator[pa.Table]:
    """Yield :func:`best_matches` across all item ``blocks``, one slice of probes at a time.

    Only one slice's matches are copied or sorted at a time. The others are stored once, without
    probe columns, while more blocks remain, and are released as soon as they are final. Later
    blocks only contribute items that can still enter a probe's top k.
    """
    loads = np.clip(
        probes["k"].to_numpy(),
        _MATCHES_PER_SLICE // _PROBES_PER_SLICE,
        _MATCHES_PER_SLICE,
    )
    probe_slices = _split_probes_by_load(probes, loads, _MATCHES_PER_SLICE)
    states = {}
    for items, next_block in pairwise(chain(blocks, [None])):
        get_items = cache(partial(_ItemBlock, items))
        for index, probe_slice in enumerate(probe_slices):
            states[index] = _update_top_k(
                states.get(index), probe_slice, get_items, metric
            )
            if next_block is None:
                yield states.pop(index).of(probe_slice)
