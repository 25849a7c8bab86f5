"""Deterministic spherical k-means, independent of row order and partitioning.

MLlib's ``KMeans`` samples its initial centroids per partition, so the same table with a different file
layout would produce a different index.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cabrank.operators.matrices import to_normalized_matrix, normalize_rows
from cabrank.operators.shards import Shards

# Unit vectors are summed in fixed point, so the sums are exact in any order.
_FIXED_POINT_SCALE = 2.0**24

_PAIRS_PER_MATMUL = 1 << 19


class UnitVectorCache(Shards):
    """The distinct values of a valid ``vector`` column, L2-normalized and cached on the executors."""

    def __init__(self, items: DataFrame, seed: int):
        super().__init__(items.select("vector").distinct(), _decode_unit_vectors)
        self._seed = seed

    def draw(self, sample_size: int) -> np.ndarray:
        """Sample up to ``sample_size`` distinct unit vectors in a reproducible random order."""
        fraction = (2 * sample_size + 32) / max(sum(self.collect(len)), 1)
        samples = {}
        for shard_samples in self.collect(partial(_draw_lots, fraction, self._seed)):
            samples |= shard_samples
        return np.array(
            [samples[key] for key in sorted(samples)[:sample_size]], np.float64
        )

    def fit(self, initial_centroids: np.ndarray, iterations: int = 4) -> np.ndarray:
        """Run k-means from ``initial_centroids``. Each iteration is one Spark pass over all vectors."""
        centroids = initial_centroids
        for _ in range(iterations if len(initial_centroids) else 0):
            cluster_sums = self.sum_rows(
                partial(_assign_and_sum, self.context.broadcast(centroids)),
                centroids.shape,
            )
            centroids = normalize_rows(
                np.where(
                    cluster_sums.any(axis=1, keepdims=True), cluster_sums, centroids
                )
            )
        return centroids


def _decode_unit_vectors(rows: pa.Table) -> np.ndarray:
    return to_normalized_matrix(rows["vector"]).astype(np.float32)


def _draw_lots(
    chance: float, seed: int, shard: np.ndarray
) -> dict[tuple[int, bytes], np.ndarray]:
    """Sample vectors by hash with probability ``chance``, keyed by hash and bytes to deduplicate them."""
    hashed_rows = ((zlib.crc32(row, seed), row) for row in shard.round(5))
    # Copy each row, because a view would keep the whole shard in memory until the result is sent.
    return {
        (row_hash, row.tobytes()): row.copy()
        for row_hash, row in hashed_rows
        if row_hash < chance * 2**32
    }


def _assign_and_sum(
    centres: Broadcast, shard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vectors = shard.astype(np.float64)
    return sum_by_cell(vectors, find_nearest_cells(vectors, centres.value))


def find_nearest_cells(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, len(vectors) * len(centres) // _PAIRS_PER_MATMUL + 1
    )
    return np.concatenate([(chunk @ centres.T).argmax(axis=1) for chunk in chunks])


def sum_by_cell(
    vectors: np.ndarray, cell_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell ids and the fixed-point sum of the vectors in each cell."""
    order = np.argsort(cell_ids)
    unique_cell_ids, starts = np.unique(cell_ids[order], return_index=True)
    scaled = vectors[order]
    scaled *= _FIXED_POINT_SCALE
    return unique_cell_ids, np.add.reduceat(np.rint(scaled, out=scaled), starts)
