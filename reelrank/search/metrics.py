"""Vector distance and similarity metrics, each expressed as a cost to minimise."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np

from reelrank.functions.matrices import row_sums, normalize_rows

# Higher than the cost of any valid cosine, so pairs with an undefined cosine rank last.
_UNDEFINED_COSINE_COST = 2.0

# Exceeds the rounding error of a float64 dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Metric:
    """The ranking metric of a search. With ``decimals``, costs equal after rounding are ties."""

    kind: Literal["l2", "cosine", "dot"]
    decimals: int | None = None

    @property
    def tie_width(self) -> float:
        """The maximum difference between two costs that can still tie."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def probe_terms(self, probes: np.ndarray) -> np.ndarray:
        """Return rows whose products with :meth:`item_terms` rank each probe's items by cost."""
        if self.kind == "l2":
            return np.column_stack([-2 * probes, np.ones(len(probes))])
        return np.column_stack([-normalize_rows(probes), probes.any(axis=1)])

    def item_terms(self, items: np.ndarray, longest: float | None = None) -> np.ndarray:
        """Return the item side of the matrix product that estimates costs.

        Chunks of a block are only comparable if each gets the block's maximum norm as ``longest``.
        """
        if self.kind == "l2":
            return np.column_stack([items, np.einsum("ij,ij->i", items, items)])
        if self.kind == "cosine":
            return np.column_stack(
                [normalize_rows(items), _UNDEFINED_COSINE_COST * ~items.any(axis=1)]
            )
        longest = longest or np.linalg.norm(items, axis=1).max() or 1.0
        return np.column_stack([items / longest, np.zeros(len(items))])

    def estimates(self, costs: np.ndarray, probe_terms: np.ndarray) -> np.ndarray:
        """Convert one cost per probe to its matrix product estimate, up to rounding error.

        Dot products are scaled per block, so their only valid bound is infinity.
        """
        if self.kind == "l2":
            return costs - np.square(probe_terms[:, :-1] / 2).sum(axis=1)
        return costs if self.kind == "cosine" else np.full(len(costs), np.inf)

    def measure(self, probes: np.ndarray, items: np.ndarray) -> dict[str, np.ndarray]:
        """Compute exact ``cost``, ``l2_sq`` and ``cosine`` (NaN if undefined) for aligned rows.

        Unlike a matrix product, this gives bit-identical results for equal pairs in any task.
        """
        l2_sq = row_sums(np.square(probes - items))
        dot = row_sums(probes * items)
        norm_product = np.sqrt(row_sums(np.square(probes))) * np.sqrt(
            row_sums(np.square(items))
        )
        cosine = np.divide(
            dot, norm_product, out=np.full(len(dot), np.nan), where=norm_product > 0
        )
        costs = {
            "l2": l2_sq,
            "cosine": np.nan_to_num(-cosine, nan=_UNDEFINED_COSINE_COST),
            "dot": -dot,
        }
        cost = costs[self.kind]
        if self.decimals is not None:
            # Round half away from zero to match Spark; NumPy rounds half to even.
            cost = (
                np.trunc(cost * 10**self.decimals + np.copysign(0.5, cost))
                * self.tie_width
            )
        return {"cost": cost, "l2_sq": l2_sq, "cosine": cosine}


L2 = Metric("l2")
COSINE = Metric("cosine")
DOT = Metric("dot")


def meets_cosine_threshold(
    estimates: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the (left, right) vector pairs with a cosine of at least ``min_cosine``.

    ``estimates`` holds their cosines from a float64 matrix product. Pairs within rounding error
    of the threshold are recomputed exactly.
    """
    mask = estimates >= min_cosine - _ROUNDING_TOLERANCE
    borderline = mask & (estimates <= min_cosine + _ROUNDING_TOLERANCE)
    row, column = np.divmod(np.flatnonzero(borderline), len(right))
    mask[row, column] = COSINE.measure(left[row], right[column])["cosine"] >= min_cosine
    return mask
