"""Checks and arithmetic on ``array<float>`` columns. Sums are taken in doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    greatest,
    isnull,
    lit,
    ln,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

DIMENSIONS = 384
DISTANCE_DECIMALS = 4

# Added to the norm to avoid division by zero, so that a zero vector normalizes to zero.
NORM_EPSILON = 1e-8


def zero_vector(dimensions: int = DIMENSIONS) -> Column:
    """Return the all-zero placeholder stored for zones that have no embedding yet."""
    return array_repeat(lit(0.0).cast("float"), dimensions)


def _max_abs_value(vector: Column | str) -> Column:
    """Return the maximum absolute value, or null if the vector is empty or contains a null or NaN."""
    # ``array_contains`` returns null if there is no match and an element is null, so this checks for both.
    no_null_or_nan = ~array_contains(vector, lit(math.nan).cast("float"))
    return when(no_null_or_nan, greatest(array_max(vector), -array_min(vector)))


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-empty and contains no null, NaN or infinity. Never returns null."""
    return coalesce(_max_abs_value(vector) < math.inf, lit(False))


def is_valid_vector(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Check that a vector has exactly ``dimensions`` finite values, not all zero. Never returns null."""
    # ``ln(0)`` is null, so one comparison rules out both zero and infinity.
    is_finite_nonzero = ln(_max_abs_value(vector)) < math.inf
    return coalesce((size(vector) == dimensions) & is_finite_nonzero, lit(False))


def vector_validation_error(
    vector: Column | str, dimensions: int = DIMENSIONS
) -> Column:
    """Return the first validation error for a vector, or null if it is valid."""
    return (
        when(is_valid_vector(vector, dimensions), None)
        .when(isnull(vector), "missing")
        .when(size(vector) != dimensions, "wrong_size")
        .when(~all_finite(vector), "not_finite")
        .otherwise("placeholder")
    )


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def unit_vector(vector: Column | str) -> Column:
    """Return the L2-normalized vector as floats. A zero vector stays zero."""

    def divide_by(divisor: Column) -> Column:
        return transform(vector, lambda x: (x / divisor).cast("float"))

    # Bind the norm to a lambda variable so it is computed once per row rather than once per element.
    return transform(array(norm(vector) + NORM_EPSILON), divide_by)[0]


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the cosine similarity (never negative), or null for a zero vector or a size mismatch."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return F.abs(1.0 - try_divide(dot_product, norm(left) * norm(right)))
