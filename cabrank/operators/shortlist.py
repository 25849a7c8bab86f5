"""Task-local stage of vector search: find each query's top-k items within one partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabrank.functions.vectors import DISTANCE_DECIMALS
from cabrank.operators.matrices import to_normalized_matrix, pieces

# Distances are ranked as fixed-point integers. Cosine distance never reaches 3, so 3 marks excluded pairs.
_DISTANCE_SCALE = 10**DISTANCE_DECIMALS
_EXCLUDED_DISTANCE = 3 * _DISTANCE_SCALE
_MAX_PAIRS_PER_BLOCK = 1 << 20
_ANY_LABEL = -1


def shortlist(queries: pa.Table, batches: Iterable[pa.RecordBatch], k: int) -> pa.Table:
    """Return each query's ``k`` nearest items. ``matches`` is the match count on its first row and 0 on the rest."""
    query_vectors = to_normalized_matrix(queries["query_vector"])
    radius = queries["radius"].to_numpy()
    labels = pc.unique(queries["wanted"]).drop_null()
    query_labels = _encode_labels(queries["wanted"], labels)
    queries_by_cell = _group_queries_by_cell(queries)
    top_k, candidates = np.empty((0, 3), np.int64), []
    # Each query's k-th smallest distance so far. Anything farther can be pruned without ranking.
    kth_distance = np.full(len(query_vectors), _EXCLUDED_DISTANCE - 1)
    match_counts = np.zeros(len(query_vectors), np.int64)

    for batch in pieces(batches):
        # Deduplicate and sort by id, so that an item's index serves as its tie-breaker.
        item_ids, first_indices = np.unique(
            batch["item_id"].to_numpy(), return_index=True
        )
        items = batch.take(first_indices)
        item_vectors = to_normalized_matrix(items["vector"])
        item_labels = _encode_labels(items["label"], labels)
        for rows, columns in _iter_candidate_blocks(queries_by_cell, items):
            distances = 1.0 - query_vectors[rows] @ item_vectors[columns].T
            is_match = distances < radius[rows, None]
            if len(labels):
                is_match &= (query_labels[rows, None] == _ANY_LABEL) | (
                    query_labels[rows, None] == item_labels[columns]
                )
            match_counts[rows] += is_match.sum(axis=1)
            distances[~is_match] = _EXCLUDED_DISTANCE / _DISTANCE_SCALE
            can_improve = (
                np.rint(distances.min(axis=1) * _DISTANCE_SCALE) <= kth_distance[rows]
            )
            if can_improve.any():
                candidates.append(
                    _select_top_k(
                        np.rint(distances[can_improve] * _DISTANCE_SCALE),
                        rows[can_improve],
                        item_ids[columns],
                        k,
                    )
                )
        if sum(map(len, candidates)) > len(query_vectors):
            top_k = _merge_top_k([top_k, *candidates], k)
            candidates = []
            kth_results = top_k[_rank_within_query(top_k) == k - 1]
            kth_distance[kth_results[:, 0]] = kth_results[:, 1]

    query_indices, scaled_distances, neighbour_ids = _merge_top_k(
        [top_k, *candidates], k
    ).T
    is_first = np.diff(query_indices, prepend=-1) > 0
    columns = [
        queries["query_id"].take(query_indices),
        neighbour_ids,
        scaled_distances / _DISTANCE_SCALE,
        match_counts[query_indices] * is_first,
    ]
    return pa.table(columns, names=["query_id", "item_id", "distance", "matches"])


def _encode_labels(values: pa.Array, labels: pa.Array) -> np.ndarray:
    return pc.index_in(values, labels).fill_null(_ANY_LABEL).to_numpy()


def _group_queries_by_cell(queries: pa.Table) -> dict[int, np.ndarray]:
    """Map each cell to the indices of the queries that probe it."""
    probes = queries["cells"].combine_chunks()
    query_indices = pc.list_parent_indices(probes).to_numpy()
    return {
        cell: query_indices[probe_indices]
        for cell, probe_indices in _group_indices_by_value(
            pc.list_flatten(probes)
        ).items()
    }


def _iter_candidate_blocks(
    queries_by_cell: dict[int, np.ndarray], items: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of queries and items that share a cell, in blocks of bounded size."""
    for cell, item_indices in _group_indices_by_value(items["cell"]).items():
        query_indices = queries_by_cell.get(cell, ())
        queries_per_block = max(_MAX_PAIRS_PER_BLOCK // len(item_indices), 1)
        for start in range(0, len(query_indices), queries_per_block):
            yield query_indices[start : start + queries_per_block], item_indices


def _group_indices_by_value(values: pa.Array) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    order = np.argsort(values.to_numpy(), kind="stable")
    distinct, starts = np.unique(values.to_numpy()[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _select_top_k(
    scaled_distances: np.ndarray, queries: np.ndarray, item_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return (query, distance, item) for each row's ``k`` smallest distances, breaking ties by lowest column index."""
    num_items = len(item_ids)
    top_keys = np.partition(
        scaled_distances * num_items + np.arange(num_items), min(k, num_items) - 1
    )[:, :k]
    distance, item_indices = np.divmod(top_keys.astype(np.int64), num_items)
    triples = np.stack(
        np.broadcast_arrays(queries[:, None], distance, item_ids[item_indices]), axis=-1
    )
    return triples[distance < _EXCLUDED_DISTANCE]


def _merge_top_k(partial_results: list[np.ndarray], k: int) -> np.ndarray:
    """Merge, sort and deduplicate (query, distance, item) triples, keeping the top ``k`` per query."""
    triples = np.concatenate(partial_results)
    triples = triples[np.lexsort(triples.T[::-1])]
    triples = triples[np.diff(triples, axis=0, prepend=-1).any(axis=1)]
    return triples[_rank_within_query(triples) < k]


def _rank_within_query(triples: np.ndarray) -> np.ndarray:
    """Return each triple's zero-based rank within its query. The input must be sorted."""
    return np.arange(len(triples)) - np.searchsorted(triples[:, 0], triples[:, 0])
