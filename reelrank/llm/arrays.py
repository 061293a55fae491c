"""NumPy helpers for the batches of text that Spark hands to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Text that is worked on at a time. Scratch arrays are some tens of times larger.
SLICE_BYTES = 2**19

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Flat(NamedTuple):
    """Sequences laid end to end: number ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The sequence that each of the ascending positions lies in."""
        return np.repeat(
            np.arange(len(self.offsets) - 1),
            np.diff(np.searchsorted(positions, self.offsets)),
        )

    def take(self, chosen: np.ndarray) -> Flat:
        """The chosen sequences, in the order given."""
        return self.cut(self.offsets[chosen], self.offsets[chosen + 1])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Flat:
        """The given stretches of the data as new sequences."""
        return Flat(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def to_binary(self) -> pa.Array:
        """Sequences of bytes as an Arrow array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Sequences of numbers as an Arrow array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.data)


def flatten(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Flat:
    """The bytes of the texts, each set between ``before`` and ``after``. Null is empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    texts = pc.binary_join_element_wise(before, texts, after, b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return Flat(
        np.frombuffer(texts.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, range after range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True at the first position and wherever one of the keys differs from the position before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the others."""
    values = (values ^ (values >> np.uint64(31))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def make_substring_hasher(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any stretches of ``data`` by their content, each in constant time."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(data) + 1))

    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers(int(ODD_MULTIPLIER))[1:] * data.astype(np.uint64), out=sums[1:])
    back = powers(pow(int(ODD_MULTIPLIER), -1, 2**64))
    return lambda starts, ends: mix_bits((sums[ends] - sums[starts]) * back[starts])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, of about ``limit`` bytes each."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of one column."""
    for batch in batches:
        for rows in text_slices(batch[column], limit):
            yield batch[rows]


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Have the jobs of the block pass batches of about ``size`` bytes to their tasks.

    By default a batch takes up to 64 MiB, both outside the executor's heap and in Python.
    """
    before = spark.conf.get(_BATCH_BYTES_KEY, None)
    spark.conf.set(_BATCH_BYTES_KEY, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_BATCH_BYTES_KEY, before)


def set_default_batch_size(spark: SparkSession) -> None:
    """Have the session pass batches of 4 MiB to its tasks, unless its owner has chosen a size.

    This is for results that the caller computes later, out of reach of :func:`batches_of`.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(8 * SLICE_BYTES))


def text_function(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Make a column function of one that maps an Arrow array of texts to one value each."""

    def in_slices(texts):
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [function(texts[rows]) for rows in text_slices(texts, limit)]
        )

    in_slices.__name__ = getattr(function, "__name__", "text_function")
    # The mark keeps the optimiser from copying so costly a call into filters and projections.
    call = arrow_udf(in_slices, result_type).asNondeterministic()
    return lambda text: call(make_valid_utf8(text))
