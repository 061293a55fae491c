"""Exact pattern matching by convolution, using a number-theoretic transform (NTT).

A block matches a window at an offset where the sum of squared differences (SSD) is zero. The SSD
equals two sums of squares minus twice the cross-correlation, and one transform gives the
correlation at every offset. All arithmetic is on integers, so there is no rounding error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class PrimeField(NamedTuple):
    """The integers modulo a ``prime`` below 2^32, with ``generator`` as a primitive root.

    Arrays hold unsigned 64-bit integers, one sequence per column.
    """

    prime: int
    generator: int

    def reduce(self, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` modulo the prime. NumPy's floor division is much faster than ``%``."""
        return values - values // self.prime * self.prime

    def _reduce_sum(self, values: np.ndarray) -> np.ndarray:
        # Subtracting the prime from a smaller value underflows, so the minimum keeps the original.
        return np.minimum(values, values - self.prime)

    def _powers(self, root: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            powers = np.append(
                powers, self.reduce(powers * pow(root, len(powers), self.prime))
            )
        return powers

    def transform(self, columns: np.ndarray, inverse: bool = False) -> np.ndarray:
        """Compute the NTT of each column. The column length must be a power of two."""
        size, num_columns = columns.shape
        if (self.prime - 1) % size:
            raise ValueError(
                f"there is no transform of {size} values modulo {self.prime}"
            )
        root = pow(
            self.generator,
            (self.prime - 1) // size * (-1 if inverse else 1),
            self.prime,
        )
        twiddles = self._powers(root, size // 2)[:, None, None]
        spectra = columns.reshape(1, size, num_columns)
        while half := spectra.shape[1] // 2:
            even = spectra[:, :half]
            odd = self.reduce(spectra[:, half:] * twiddles[::half])
            spectra = self._reduce_sum(
                np.concatenate([even + odd, even + self.prime - odd])
            )
        spectra = spectra.reshape(size, num_columns)
        return self.reduce(spectra * pow(size, -1, self.prime)) if inverse else spectra

    def squared_differences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Compute the SSD of block and window, modulo the prime, for each offset and column."""
        block_length = len(blocks)
        window_length = len(windows)
        size = 1 << (window_length - 1).bit_length()

        def padded_transform(columns: np.ndarray) -> np.ndarray:
            padded = np.zeros((size, columns.shape[1]), np.uint64)
            padded[: len(columns)] = columns
            return self.transform(padded)

        product = self.reduce(
            padded_transform(blocks[::-1]) * padded_transform(windows)
        )
        correlation = self.transform(product, inverse=True)[
            block_length - 1 : window_length
        ]
        prefix_sums = self.reduce(windows * windows).cumsum(axis=0)
        sum_squares = prefix_sums[block_length - 1 :] + self.reduce(
            blocks * blocks
        ).sum(axis=0)
        sum_squares[1:] -= prefix_sums[:-block_length]
        return self.reduce(sum_squares + 2 * (self.prime - correlation))


# Primes that support transforms of up to 2^27 values. Their product exceeds any possible SSD.
PRIME_FIELDS = (
    PrimeField(3 * 2**30 + 1, 5),
    PrimeField(13 * 2**28 + 1, 3),
    PrimeField(29 * 2**27 + 1, 3),
)


def match_blocks(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Flag the offsets at which each column of ``blocks`` occurs in the same column of ``windows``.

    Values range from 0 to 2^31. An SSD is zero if it is zero modulo primes whose product exceeds
    it, so additional primes are tried only as needed, and only on columns with a candidate match.
    """
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_ssd = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    is_match = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    for field in PRIME_FIELDS:
        candidates = np.flatnonzero(is_match.any(axis=0))
        if not max_ssd or not len(candidates):
            break
        ssd = field.squared_differences(blocks[:, candidates], windows[:, candidates])
        is_match[:, candidates] &= ssd == 0
        max_ssd //= field.prime
    return is_match
