"""Numeric column expressions shared by features, scoring and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, rint, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def scale_and_round(value: Column | str, decimals: int) -> Column:
    """Multiply by ``10**decimals`` and round half to even, e.g. 10.5 becomes 1050 with two decimals."""
    return rint(as_column(value).cast("double") * 10.0**decimals)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even by scaling in double precision.

    Spark's ``round`` and ``bround`` convert through a decimal string instead. They are slower and differ
    near ties: they round 1.015 to 1.02, although the double is slightly below 1.015.
    """
    return scale_and_round(value, decimals) / 10.0**decimals


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to ``[lower, upper]``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name. Used to merge partial aggregates."""
    return [total(name).alias(name) for name in names]
