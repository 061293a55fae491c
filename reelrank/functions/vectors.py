"""Vector arithmetic on array columns. Storage uses 32-bit floats; computation uses doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    expr,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

Vector = Column | str


def is_finite(vector: Vector) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite elements."""
    # NaN sorts above infinity, and array_contains returns null if it finds a null but no match.
    no_negative_inf = ~array_contains(vector, lit(-math.inf).cast("float"))
    return coalesce(no_negative_inf & (array_max(vector) < math.inf), lit(False))


def is_valid_vector(vector: Vector, dimension: int) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite."""
    return array_size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_nonzero(vector: Vector) -> Column:
    """Check that the vector has a nonzero element, so that cosine similarity is defined."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Vector, right: Vector) -> Column:
    """Compute the dot product, summing in element order."""
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def norm(vector: Vector) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def l2_sq(left: Vector, right: Vector) -> Column:
    """Compute the squared Euclidean distance."""
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def cosine(left: Vector, right: Vector) -> Column:
    """Compute the cosine similarity of two vectors; null if either is the zero vector."""
    return try_divide(dot(left, right), norm(left) * norm(right))


def mean_vector(vector: str, dimension: int, weight: str = "1") -> Column:
    """Aggregate function: the element-wise mean of ``vector``, weighted by a positive ``weight``.

    Each element is summed separately, so Spark can partially aggregate before the shuffle and a
    group of any size needs only ``dimension`` values of state.
    """
    weight_expr = f"double({weight})"
    means = (
        f"sum(get({vector}, {i}) * {weight_expr}) / sum({weight_expr})"
        for i in range(dimension)
    )
    return expr(f"array({', '.join(means)})")
