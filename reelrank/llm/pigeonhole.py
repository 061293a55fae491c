"""Link 64-bit codes within a Hamming distance using the generalised pigeonhole principle.

The bits are split into partitions, each with a search radius of -1 or more. If the sum of
``radius + 1`` over all partitions exceeds the distance, any two codes within that distance are
within the radius in at least one partition. This holds for any such allocation, so each code uses
the radii with the lowest estimated cost.
Based on Qin et al., "GPH: similarity search in Hamming space" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelrank.limits import ConfigLimit
from reelrank.llm import arrays
from reelrank.llm.tallies import sum_batch_counts
from reelrank.operators import skew
from reelrank.operators.graphs import merge_labels
from reelrank.sources.scratch import materialize

# Average number of codes per cell, the shard of a bit partition's index that one task probes.
CELL_CODES = ConfigLimit("spark.reelrank.llm.cellCodes", 4096)

_CODE_BITS = 64
_CHUNK_BITS = 11
_PAIRS_PER_BATCH = 2**20
_FIRST_TRIES, _MORE_TRIES = 4, 8
_STRIDE = 1_000_003
_INDEXED = -1


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, _CODE_BITS
    )


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each code's bits at ``positions`` into an integer."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    subsets = (
        c for size in range(radius + 1) for c in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the partition count that minimises lookups plus candidates, assuming uniform codes."""

    def estimate_cost(num_partitions: int) -> float:
        width = _CODE_BITS // num_partitions
        radii = [
            len(split) - 1
            for split in np.array_split(range(distance + 1), num_partitions)
        ]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            1 + num_codes / 2**width
        )

    return min(range(2, min(_CODE_BITS, max(2, distance + 1)) + 1), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, num_codes: int, num_partitions: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    ``cooccurrence[i, j]`` is the number of codes with both bits ``i`` and ``j`` set.
    """
    mean = np.diag(cooccurrence) / max(num_codes, 1)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    abs_corr = np.abs(
        cooccurrence / max(num_codes, 1) - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(_CODE_BITS)), []
    for split in np.array_split(range(_CODE_BITS), num_partitions):
        group: list[int] = []
        while len(group) < len(split):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Find each code's minimum-cost radii by dynamic programming over the partitions.

    ``costs[partition, code, n]`` is the cost of radius ``n - 1``. For each code, the selected ``n``
    sum to the last index of that axis. Returns radii indexed by partition and code.
    """
    num_partitions, num_codes, num_options = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(num_options), (num_codes, num_options))
    ]
    for cost in costs[1:]:
        totals = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_options)
        ]
        choices.append(np.stack([total.argmin(axis=1) for total in totals], axis=1))
        min_costs = np.stack([total.min(axis=1) for total in totals], axis=1)
    radii = np.empty((num_partitions, num_codes), np.int64)
    remaining = np.full(num_codes, num_options - 1)
    for partition_id in reversed(range(num_partitions)):
        allocated = choices[partition_id][np.arange(num_codes), remaining]
        radii[partition_id], remaining = allocated - 1, remaining - allocated
    return radii


@dataclass(frozen=True)
class _BitPartition:
    """A subset of bit positions, ``bits``, whose last ``cell_bits`` determine a code's cell.

    The positions are split into short ``chunks``. For each chunk, ``shares`` holds the fraction of
    all codes at a given Hamming distance from a given value, indexed by value and distance.
    """

    bits: np.ndarray
    cell_bits: int
    chunks: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def inner_bits(self) -> int:
        return len(self.bits) - self.cell_bits

    def costs(self, bits: np.ndarray, num_codes: int) -> np.ndarray:
        """Estimate lookups plus candidates at radius -1, 0, ..., assuming independent chunks."""
        chunk_pmfs = [
            s[_project_bits(bits, chunk)] for chunk, s in zip(self.chunks, self.shares)
        ]
        pmf, radii = chunk_pmfs[0], range(chunk_pmfs[0].shape[1])
        for chunk_pmf in chunk_pmfs[1:]:
            pmf = np.stack(
                [(pmf[:, : r + 1] * chunk_pmf[:, r::-1]).sum(axis=1) for r in radii], 1
            )
        lookups = np.array(
            [_hamming_ball_size(len(self.bits), radius) for radius in radii], float
        )
        return np.pad(num_codes * pmf.cumsum(axis=1) + lookups, ((0, 0), (1, 0)))


def _sum_code_counts(
    codes_df: DataFrame, size: int, count_fn: Callable[[np.ndarray], np.ndarray]
):
    return sum_batch_counts(
        codes_df, size, lambda batch: count_fn(_unpack_bits(batch["code"].to_numpy()))
    )


def _plan_partitions(
    codes_df: DataFrame, num_codes: int, distance: int
) -> list[_BitPartition]:
    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits).astype(np.int64).ravel()

    cooccurrence = _sum_code_counts(
        codes_df, _CODE_BITS**2, count_cooccurrences
    ).reshape(_CODE_BITS, _CODE_BITS)
    groups = group_bits(
        cooccurrence, num_codes, choose_partition_count(num_codes, distance)
    )
    chunks = [np.array_split(group, -(-len(group) // _CHUNK_BITS)) for group in groups]
    all_chunks = [chunk for group_chunks in chunks for chunk in group_chunks]

    def count_chunk_values(bits: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_project_bits(bits, c), minlength=2**_CHUNK_BITS)
            for c in all_chunks
        ]
        return np.concatenate(counts)

    counts = _sum_code_counts(
        codes_df, len(all_chunks) << _CHUNK_BITS, count_chunk_values
    )
    histograms = iter(counts.reshape(len(all_chunks), -1) / max(num_codes, 1))

    def next_distance_pmf(width: int) -> np.ndarray:
        masks = _flip_masks(width, distance)
        neighbour_freqs = next(histograms)[np.arange(2**width)[:, None] ^ masks]
        return neighbour_freqs @ (
            np.bitwise_count(masks)[:, None] == np.arange(distance + 1)
        )

    cell_bits = (num_codes // CELL_CODES.of(codes_df)).bit_length()
    return [
        _BitPartition(
            group,
            min(cell_bits, len(group)),
            group_chunks,
            [next_distance_pmf(len(chunk)) for chunk in group_chunks],
        )
        for group, group_chunks in zip(groups, chunks)
    ]


def _route_to_cells(
    batches: Iterable[pa.RecordBatch], partitions: list[_BitPartition], num_codes: int
) -> Iterator[pa.RecordBatch]:
    """Emit index rows for each code's own cells and probe rows for the cells within its radii."""

    def build_batch(
        partition_id: int, cells: np.ndarray, radii: np.ndarray, codes: np.ndarray
    ) -> pa.RecordBatch:
        cells, radii, codes = (
            a.ravel() for a in np.broadcast_arrays(cells, radii, codes)
        )
        cells = cells * len(partitions) + partition_id
        return pa.record_batch(
            {"cell": cells, "radius": radii.astype(np.int32), "code": codes}
        )

    for batch in batches:
        codes = batch["code"].to_numpy()
        bits = _unpack_bits(codes)
        radii = allocate_radii(np.stack([p.costs(bits, num_codes) for p in partitions]))
        for partition_id, partition in enumerate(partitions):
            cells = _project_bits(bits, partition.bits[partition.inner_bits :])
            yield build_batch(partition_id, cells, np.array(_INDEXED), codes)
            for radius in range(radii[partition_id].max(initial=-1) + 1):
                masks = _flip_masks(partition.cell_bits, radius)
                remaining_radii = radius - np.bitwise_count(masks).astype(int)
                probes = np.flatnonzero(radii[partition_id] == radius)[:, None]
                for block in _iter_blocks(probes, len(masks)):
                    yield build_batch(
                        partition_id,
                        cells[block] ^ masks,
                        remaining_radii,
                        codes[block],
                    )


def _iter_blocks(items: np.ndarray, fan_out: int) -> Iterator[np.ndarray]:
    step = max(1, _PAIRS_PER_BATCH // fan_out)
    return (items[start : start + step] for start in range(0, len(items), step))


class _CellIndex:
    """An index over a cell's distinct ``codes`` that tracks their connected component labels.

    The codes at the positions in ``indexed`` are bucketed by their ``bucket_keys``.
    """

    def __init__(
        self, codes: np.ndarray, bucket_keys: np.ndarray, indexed: np.ndarray
    ) -> None:
        self.codes = codes
        self.labels = np.arange(len(codes))
        self._indexed = indexed[np.lexsort((indexed, bucket_keys[indexed]))]
        self._values = bucket_keys[self._indexed]
        self._buckets = self._values.searchsorted(self._values)

    def link(self, probes: np.ndarray, probe_keys: np.ndarray, distance: int) -> None:
        """Link each probe to the codes within ``distance`` in the bucket given by ``probe_keys``.

        Only codes in other components are candidates, since only they can add a link. Members of a
        component share a comparison budget, which grows until each has checked all its candidates
        in a single pass. Near-duplicates merge early and are not compared again.
        """
        starts = self._values.searchsorted(probe_keys)
        sizes = self._values.searchsorted(probe_keys, "right") - starts
        is_active, budget = sizes > 0, _FIRST_TRIES
        while is_active.any():
            probes = probes[is_active]
            starts = starts[is_active]
            sizes = sizes[is_active]
            members, component_starts, component_ends = self._by_group(probes, starts)
            num_candidates = sizes - (component_ends - component_starts)
            num_checks = np.minimum(
                num_candidates,
                -(-budget // np.maximum(component_ends - component_starts, 1)),
            )
            # A singleton starts with its neighbours; members of a larger component start at
            # scattered offsets.
            scan_offsets = (probes - self.labels[probes]) * _STRIDE
            for batch in arrays.bounded_slices(num_checks, _PAIRS_PER_BATCH):
                rows = np.arange(batch.start, batch.stop).repeat(num_checks[batch])
                candidate_idx = (
                    arrays.concat_ranges(scan_offsets[batch], num_checks[batch])
                    % num_candidates[rows]
                )
                # Wrapping around the bucket from the end of the probe's component visits only the
                # other components.
                positions = (
                    starts[rows]
                    + (component_ends[rows] + candidate_idx - starts[rows])
                    % sizes[rows]
                )
                self._verify(probes[rows], members[positions], distance)
            is_active = num_checks < num_candidates
            budget = budget * _MORE_TRIES

    def _by_group(
        self, probes: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index sorted by bucket and component, and each probe's component bounds."""
        keys = self._buckets * len(self.codes) + self.labels[self._indexed]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        search_keys = buckets * len(self.codes) + self.labels[probes]
        return (
            self._indexed[order],
            keys.searchsorted(search_keys),
            keys.searchsorted(search_keys, "right"),
        )

    def _verify(self, left: np.ndarray, right: np.ndarray, distance: int) -> None:
        is_match = (
            np.bitwise_count((self.codes[left] ^ self.codes[right]).view(np.uint64))
            <= distance
        )
        self.labels = merge_labels(self.labels, left[is_match], right[is_match])


def _probe_cell(
    rows: pa.Table, partitions: list[_BitPartition], distance: int
) -> pa.Table:
    """Look up and verify a cell's probes, and return a spanning forest of the linked codes."""
    partition = partitions[rows["cell"][0].as_py() % len(partitions)]
    codes, nodes = np.unique(rows["code"].to_numpy(), return_inverse=True)
    bucket_keys = _project_bits(
        _unpack_bits(codes), partition.bits[: partition.inner_bits]
    )
    radii = rows["radius"].to_numpy()
    index = _CellIndex(codes, bucket_keys, nodes[radii == _INDEXED])
    for radius in range(radii.max() + 1):
        masks = _flip_masks(partition.inner_bits, radius)
        for probes in _iter_blocks(nodes[radii == radius], len(masks)):
            index.link(
                probes.repeat(len(masks)),
                (bucket_keys[probes, None] ^ masks).ravel(),
                distance,
            )
    is_non_root = index.labels != np.arange(len(codes))
    return pa.table(
        {"node": codes[is_non_root], "other": codes[index.labels[is_non_root]]}
    )


def build_hamming_edges(codes_df: DataFrame, distance: int) -> DataFrame:
    """Return ``node``-``other`` edges with the same connectivity as all pairs within ``distance``.

    ``codes_df`` must be materialized and have distinct values in ``code``. Skewed cells are salted
    into tiles, each pairing a subset of the indexed codes with a subset of the probes. No task
    emits more edges than it has codes.
    """
    if not 0 <= distance < _CODE_BITS:
        raise ValueError(f"distance must be from 0 to {_CODE_BITS - 1}")
    num_codes = codes_df.count()
    partitions = _plan_partitions(codes_df, num_codes, distance)
    routed_df = materialize(
        codes_df.mapInArrow(
            lambda batches: _route_to_cells(batches, partitions, num_codes),
            "cell BIGINT, radius INT, code BIGINT",
        )
    )
    fan_out = 1 + _hamming_ball_size(
        partitions[0].cell_bits, distance // len(partitions)
    )
    skewed_cells = skew.find_large_keys(
        routed_df, ["cell"], 2 * fan_out * CELL_CODES.of(codes_df)
    )
    num_salts = col(skew.NUM_SALTS_COLUMN)
    is_indexed = col("radius") == _INDEXED
    salt = skew.hash_bucket(num_salts, "code").cast("long")
    replica = col("other").cast("long")
    tile = when(is_indexed, salt * num_salts + replica).otherwise(
        replica * num_salts + salt
    )
    return (
        skew.with_salt_counts(routed_df, skewed_cells)
        .withColumn("other", skew.explode_buckets(num_salts))
        .select("cell", "radius", "code", tile.alias("tile"))
        .repartition(skew.choose_shuffle_partitions(routed_df), "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda rows: _probe_cell(rows, partitions, distance),
            "node BIGINT, other BIGINT",
        )
    )
