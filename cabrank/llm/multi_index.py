"""Approximate maximum-inner-product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids is the vector's
*cell*. A query's distance to a cell, the negative inner product, is the sum of its distances to the two
centroids, so a heap can enumerate cells by increasing distance without scoring them all. The entries of the
probed cells are reranked using their original vectors.

For Spark, the entries are ordered by cell and split into *slabs* of bounded size; a large cell spans
several slabs. The unit of work is a *tile*: one slab joined with one block of the queries that probe it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from cabrank.functions.vectors import all_finite, is_valid_vector
from cabrank.llm.arrays import (
    lengths_to_offsets,
    mix64,
    numbers,
    pack_binary,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from cabrank.llm.staging import materialize
from cabrank.operators.matrices import to_matrix
from cabrank.operators.skew import top_k_per_key
from cabrank.session import SHUFFLE_PARTITIONS

# At this many centroids per subspace, the broadcast table of cell offsets takes 8 MB.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_KMEANS_ITERATIONS = 10
_ROWS_PER_MATMUL = 4096
_QUERIES_PER_BLOCK = 8192


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over embeddings.

    ``entries`` has ``vec_id``, ``vector`` and ``cell``. ``layout`` holds both codebooks and the cell offsets.
    """

    entries: DataFrame
    layout: Broadcast
    size: int
    dimensions: int

    def search(
        self, queries: DataFrame, k: int, visits: int, slab_rows: int = 1 << 16
    ) -> DataFrame:
        """Return the top ``k`` entries from the cells nearest to each query (``vec_id``, ``embedding``).

        Whole cells are probed until their total entry count exceeds both ``visits`` and ``k``; the search is
        exact when ``visits`` equals the index size. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``,
        the inner product in double precision. Ties go to the smaller id, and a query's own id is excluded.
        Queries are validated and deduplicated like the vectors in ``build_multi_index``.
        """
        queries = materialize(_select_valid_vectors(queries, self.dimensions))
        # Entries are replicated per block, so increase parallelism with smaller slabs rather than more blocks.
        size = max(self.size, 1)
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        slab_rows = min(slab_rows, math.ceil(size / (2 * num_cores)))
        num_slabs = math.ceil(size / slab_rows)
        num_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
        searcher = _TileSearcher(self.layout, k, max(visits, k), slab_rows)

        probes = queries.repartition(
            max(num_blocks, 2 * num_cores), "vec_id"
        ).mapInArrow(searcher.probes, _PROBES_SCHEMA)
        probes = probes.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks)).cast("int")
        )
        entries = self.entries.mapInArrow(
            searcher.slabs, f"{_ENTRIES_SCHEMA}, slab long"
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        # Tiles are small in bytes but compute-heavy, so their partitions must not be coalesced by size.
        num_partitions = min(
            2 * num_blocks * num_slabs, 4 * SHUFFLE_PARTITIONS.of(queries.sparkSession)
        )
        probes, entries = (
            df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for df in (probes, entries)
        )
        candidates = probes.cogroup(entries).applyInArrow(
            lambda left, right: searcher.rerank(left, right), _RESULTS_SCHEMA
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def visits_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.97, trials: int = 256
    ) -> int:
        """Estimate the ``visits`` needed to reach ``recall`` at ``k``, using a sample of ``trials`` queries.

        The ground truth is computed by brute force against every entry.
        """
        sample = _sample_by_hash(
            _select_valid_vectors(queries, self.dimensions), trials
        )
        if not len(sample) or not self.size:
            return self.size
        query_ids = sample["vec_id"].to_numpy()
        vectors = to_matrix(sample["embedding"]).astype(np.float64)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entry_ids, cells = numbers(batch, "vec_id", "cell")
                for query_id, scores in zip(
                    query_ids, vectors @ _unpack_matrix(batch["vector"]).T, strict=True
                ):
                    top_k = _top_k_indices(scores, entry_ids, query_id, k)
                    columns = [
                        np.full(len(top_k), query_id),
                        entry_ids[top_k],
                        scores[top_k],
                        cells[top_k],
                    ]
                    yield pa.record_batch(
                        columns, ["query_id", "vec_id", "score", "cell"]
                    )

        ground_truth = _top_k_per_query(
            self.entries.mapInArrow(search_brute_force, f"{_RESULTS_SCHEMA}, cell int"),
            k,
        ).toArrow()
        truth_query_ids, truth_cells = numbers(ground_truth, "query_id", "cell")
        left_codebook, right_codebook, cell_offsets = self.layout.value
        cell_sizes = np.diff(cell_offsets)
        required_visits = np.zeros(len(ground_truth), np.int64)
        for query_id, vector in zip(query_ids, vectors, strict=True):
            order = np.argsort(
                np.add.outer(
                    *_subspace_distances(vector, left_codebook, right_codebook)
                ),
                axis=None,
            )
            visited_before = np.empty_like(cell_sizes)
            visited_before[order] = lengths_to_offsets(cell_sizes[order])[:-1]
            required_visits[truth_query_ids == query_id] = visited_before[
                truth_cells[truth_query_ids == query_id]
            ]
        return (
            int(np.quantile(required_visits, recall, method="higher"))
            if len(required_visits)
            else self.size
        )


def build_multi_index(vectors: DataFrame, sample_rows: int = 50_000) -> MultiIndex:
    """Index every valid row (``vec_id``, ``embedding``), fitting the codebooks on at most ``sample_rows`` rows.

    A row is dropped if its id is null, or if its vector is null, zero, contains a null or non-finite value,
    or does not have the most common length. Rows are deduplicated by id, keeping the smallest vector.
    """
    length_counts = (
        vectors.filter(all_finite("embedding"))
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions = next(
        (row.length for row in length_counts.orderBy(desc("count"), "length").take(1)),
        0,
    )
    valid_vectors = materialize(_select_valid_vectors(vectors, dimensions))
    size = valid_vectors.count()
    sample = _sample_by_hash(valid_vectors, sample_rows, size)
    points = (
        to_matrix(sample["embedding"]).astype(np.float64)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    num_centroids = min(
        math.isqrt(size // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(points)
    )
    left_codebook, right_codebook = (
        _fit_codebook(half, num_centroids)
        for half in np.hsplit(points, [dimensions // 2])
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["embedding"]).astype(np.float64)
            left, right = np.hsplit(matrix, [dimensions // 2])
            cells = (
                _find_nearest_centroids(left, left_codebook) * num_centroids
                + _find_nearest_centroids(right, right_codebook)
            ).astype(np.int32)
            packed = pack_binary(matrix.ravel(), np.arange(len(batch) + 1) * dimensions)
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": packed, "cell": cells}
            )

    entries = materialize(valid_vectors.mapInArrow(quantise, _ENTRIES_SCHEMA))
    cells, counts = numbers(entries.groupBy("cell").count().toArrow(), "cell", "count")
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cells] = counts
    layout = vectors.sparkSession.sparkContext.broadcast(
        (left_codebook, right_codebook, lengths_to_offsets(cell_sizes))
    )
    return MultiIndex(entries, layout, size, dimensions)


def cells_by_distance(
    left_distances: np.ndarray, right_distances: np.ndarray
) -> Iterator[int]:
    """Yield every cell ``i * len(right_distances) + j`` by ascending ``left_distances[i] + right_distances[j]``.

    With both inputs sorted, a pair is pushed only when its predecessor is popped, so the heap holds at
    most one pair per centroid.
    """
    rows = np.argsort(left_distances, kind="stable")
    columns = np.argsort(right_distances, kind="stable")
    left_sorted = left_distances[rows].tolist()
    right_sorted = right_distances[columns].tolist()
    rows = (rows * len(right_distances)).tolist()
    columns = columns.tolist()
    heap = [(left_sorted[0] + right_sorted[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(right_sorted):
            heapq.heappush(heap, (left_sorted[i] + right_sorted[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left_sorted):
            heapq.heappush(heap, (left_sorted[i + 1] + right_sorted[0], i + 1, 0))


_ENTRIES_SCHEMA = "vec_id long, vector binary, cell int"
_PROBES_SCHEMA = "query_id long, vector binary, cells binary, slab long"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("slab", "block")


@dataclass(frozen=True)
class _TileSearcher:
    """The executor-side steps of a search."""

    layout: Broadcast
    k: int
    visits: int
    slab_rows: int

    def slabs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each entry, by a hash of its id, to one of the slabs that its cell spans."""
        cell_offsets = self.layout.value[-1]
        for batch in batches:
            ids, cells = numbers(batch, "vec_id", "cell")
            index_in_cell = mix64(ids.view(np.uint64)).view(np.int64) % (
                cell_offsets[cells + 1] - cell_offsets[cells]
            )
            yield batch.append_column(
                "slab",
                pa.array((cell_offsets[cells] + index_in_cell) // self.slab_rows),
            )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Select each query's nearest cells and emit one row per slab, listing the cells to probe in it."""
        left_codebook, right_codebook, cell_offsets = self.layout.value
        cell_sizes = np.diff(cell_offsets).tolist()
        for batch in batches:
            vectors = to_matrix(batch["embedding"]).astype(np.float64)
            for query_id, vector in zip(batch["vec_id"], vectors, strict=True):
                cells, num_visited = [], 0
                for cell in cells_by_distance(
                    *_subspace_distances(vector, left_codebook, right_codebook)
                ):
                    if cell_sizes[cell]:
                        cells.append(cell)
                        if (
                            num_visited := num_visited + cell_sizes[cell]
                        ) > self.visits:
                            break
                cells = np.sort(np.array(cells, np.int32))
                first_slabs = cell_offsets[cells] // self.slab_rows
                slab_counts = (
                    (cell_offsets[cells + 1] - 1) // self.slab_rows - first_slabs + 1
                )
                slabs = concat_ranges(first_slabs, slab_counts)
                run_offsets = find_run_offsets(slabs)
                yield pa.record_batch(
                    {
                        "query_id": pa.repeat(query_id, len(run_offsets) - 1),
                        "vector": pa.repeat(vector.tobytes(), len(run_offsets) - 1),
                        "cells": pack_binary(
                            np.repeat(cells, slab_counts), run_offsets
                        ),
                        "slab": slabs[run_offsets[:-1]],
                    }
                )

    def rerank(self, probes: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` entries among the cells that it probes in one slab."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(probes) and len(entries):
            entries = entries.sort_by("cell")
            ids, cells = numbers(entries, "vec_id", "cell")
            entry_vectors = _unpack_matrix(entries["vector"])
            query_vectors = _unpack_matrix(probes["vector"])
            probed_cells, offsets = unpack_binary(probes["cells"], np.int32)
            for row, query_id in enumerate(probes["query_id"].to_numpy()):
                query_cells = probed_cells[offsets[row] : offsets[row + 1]]
                starts = np.searchsorted(cells, query_cells)
                candidate_rows = concat_ranges(
                    starts, np.searchsorted(cells, query_cells, "right") - starts
                )
                # Unlike a BLAS product, einsum gives identical vectors identical scores regardless of row position.
                scores = np.einsum(
                    "ij,j->i",
                    entry_vectors.take(candidate_rows, axis=0),
                    query_vectors[row],
                )
                top_k = _top_k_indices(scores, ids[candidate_rows], query_id, self.k)
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidate_rows[top_k]],
                        scores[top_k],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )


def _select_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_valid_vector("embedding", dimensions)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_by_hash(
    vectors: DataFrame, sample_rows: int, total_rows: int | None = None
) -> pa.Table:
    """Return the rows with the smallest id hashes. Passing ``total_rows`` filters out most rows before the sort."""
    unit_hash = xxhash64("vec_id") / 2.0**64 + 0.5
    candidates = (
        vectors.filter(unit_hash <= (2 * sample_rows + 100) / total_rows)
        if total_rows
        else vectors
    )
    return candidates.orderBy(unit_hash, "vec_id").limit(sample_rows).toArrow()


def _unpack_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(packed, np.float64)[0].reshape(len(packed), -1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    chunks = iter_chunk_ranges(np.arange(len(points) + 1), _ROWS_PER_MATMUL)
    return np.concatenate(
        [
            (points[start:end] @ centroids.T - half_norms).argmax(axis=1)
            for start, end in chunks
        ]
    )


def _fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with k-means. The first points seed the centroids, so the input must be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        offsets = find_run_offsets(labels[order])
        centroids[labels[order[offsets[:-1]]]] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids


def _subspace_distances(
    vector: np.ndarray, left_codebook: np.ndarray, right_codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.split(vector, [left_codebook.shape[1]])
    return -(left_codebook @ left), -(right_codebook @ right)


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, excluded_id: int, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, skipping ``excluded_id``. Ties go to the smaller id."""
    indices = np.flatnonzero(ids != excluded_id)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
