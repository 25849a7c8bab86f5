"""Deterministic pseudo-random columns.

Each value is derived from a hash of a seed, a stream name and the row's key columns. Unlike ``rand``,
it does not depend on partitioning or row order, so a retried task generates the same values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    exp,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)


class RandomStreams:
    """Independent random streams for rows identified by ``key_columns``."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._source = (lit(seed), *key_columns)

    def uniform(self, stream: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        bits = shiftrightunsigned(xxhash64(*self._source, lit(stream)), 12)
        return (bits + 0.5) / 2.0**52

    def integer(self, stream: str, upper_bound: int) -> Column:
        return floor(self.uniform(stream) * upper_bound)

    def normal(
        self, stream: str, mean: Column | float = 0.0, stddev: Column | float = 1.0
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * ln(self.uniform(f"{stream}/radius")))
        return radius * cos(self.uniform(f"{stream}/angle") * math.tau) * stddev + mean

    def log_normal(self, stream: str, mean: float, stddev: float) -> Column:
        return exp(self.normal(stream, mean, stddev))

    def choice(self, stream: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(stream) * sum(weights.values())
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(when(sample < bound, value) for value, bound in cumulative_weights),
            lit([*weights][-1]),
        )
