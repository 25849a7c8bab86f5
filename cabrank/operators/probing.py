"""Select the index cells that each query probes.

A query selects cells in order of centroid distance until they contain ``k`` matching items, so a selective
label filter cannot leave it without candidates. It then selects a limited number of extra cells, again by
rank, unless their centroids are more than a *margin* further away. Both limits are the caller's effort
multiplied by an index-wide value. The extra cell limit grows with the square root of the number of cells,
so the larger an index is, the smaller the fraction that a query reads.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cabrank.operators.matrices import to_normalized_matrix

# At effort 1: extra cells per square root of the cell count, and the margin per typical cell radius.
_CELLS_PER_SQRT_ITEMS = 3.0
_MARGIN_PER_RADIUS = 0.6

# Keep the margin positive even when cells have zero spread, so that infinite effort probes them all.
_MIN_MARGIN = 0.01

# Cell selection holds about ten numbers in memory for each query-cell pair.
_PAIRS_PER_MATMUL = 1 << 17


@dataclass(frozen=True)
class CellProber:
    """Selects the index cells to probe for each query.

    ``sizes`` is the number of items in each cell, and ``spread`` their mean cosine distance from its centroid.
    """

    centres: Broadcast
    sizes: np.ndarray
    spread: float

    def cells(
        self, k: int, vector_col: str, effort: Column, *label_count_cols: str
    ) -> Column:
        """Return the cells each query probes.

        For a query with a label filter, ``label_count_cols`` lists the ``cell`` and ``count`` of its matching items.
        """

        @arrow_udf("array<int>")
        def select_cells(
            vectors: pa.Array, efforts: pa.Array, *label_counts: pa.Array
        ) -> pa.Array:
            results = []
            chunk_size = max(_PAIRS_PER_MATMUL // len(self.sizes), 1)
            for start in range(0, len(vectors), chunk_size):
                chunk = slice(start, start + chunk_size)
                match_counts = (
                    _count_matching_items(self.sizes, label_counts[0][chunk])
                    if label_counts
                    else self.sizes
                )
                probe_mask = self._chosen(
                    to_normalized_matrix(vectors[chunk]),
                    match_counts,
                    k,
                    np.c_[efforts[chunk]],
                )
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                results.append(
                    pa.ListArray.from_arrays(
                        offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                    )
                )
            return pa.concat_arrays(results)

        return select_cells(vector_col, effort, *label_count_cols)

    def _chosen(
        self, vectors: np.ndarray, match_counts: np.ndarray, k: int, effort: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells each query probes. Cells without matches get NaN, which fails any margin check."""
        distances = 1.0 - vectors @ self.centres.value.T
        match_counts = np.broadcast_to(match_counts, distances.shape)
        distances[match_counts == 0] = np.nan

        query_indices = np.c_[: len(vectors)]
        ranked_cells = distances.argsort(axis=1)
        distances = distances[query_indices, ranked_cells]
        ranked_counts = match_counts[query_indices, ranked_cells]
        is_required = (ranked_counts > 0) & (
            ranked_counts.cumsum(axis=1) - ranked_counts < k
        )
        extra_ranks = np.arange(1, len(self.sizes) + 1) - is_required.sum(
            axis=1, keepdims=True
        )
        distance_gaps = distances - distances.max(
            axis=1, keepdims=True, where=is_required, initial=0.0
        )

        margin = max(_MARGIN_PER_RADIUS * math.sqrt(2 * self.spread), _MIN_MARGIN)
        extra_cell_limit = _CELLS_PER_SQRT_ITEMS * math.sqrt(len(self.sizes))
        probe_mask = np.empty(distances.shape, bool)
        probe_mask[query_indices, ranked_cells] = (
            extra_ranks <= effort * extra_cell_limit
        ) & (distance_gaps <= effort * margin)
        return probe_mask


def _count_matching_items(cell_sizes: np.ndarray, label_counts: pa.Array) -> np.ndarray:
    """Count the items matching each query's label in each cell. All items match where ``label_counts`` is null."""
    match_counts = np.outer(
        label_counts.is_null().to_numpy(zero_copy_only=False), cell_sizes
    )
    cells, counts = (field.to_numpy() for field in label_counts.flatten().flatten())
    match_counts[pc.list_parent_indices(label_counts).to_numpy(), cells] = counts
    return match_counts
