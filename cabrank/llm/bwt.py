"""Find repeated substrings by merging the Burrows-Wheeler transforms (BWTs) of text shards.

The merge uses the interleave refinement of Holt and McMillan ("Merging of multi-string BWTs with
applications", 2014). As in Egidi and Manzini ("Lightweight BWT and LCP merging via the Gap
algorithm", 2017), the pass that separates two rows gives their longest common prefix (LCP) length, and
blocks that cannot change are skipped.

Shards are treated as cyclic, and only the first ``depth`` bytes of a suffix matter. No separator is
needed, because the caller ignores suffixes that run past the end of their own text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cabrank.llm.arrays import lengths_to_offsets, iter_chunk_ranges, find_run_offsets

# At this shard size positions fit in 16 bits, which leaves room for three ranks in a 64-bit sort key.
_SHARD_BYTES = 48 << 10


def build_suffix_array(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return a shard's suffix array, sorted by at least the first ``depth`` bytes of each suffix."""
    position_bits = len(shard).bit_length()
    positions = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        keys = np.sort(keys << position_bits | positions)
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        is_new_key = keys[1:] != keys[:-1]
        prefix_length *= ranks_per_key
        if prefix_length >= depth or is_new_key.all():
            return suffix_array
        ranks[suffix_array], rank_bits = (
            lengths_to_offsets(is_new_key).view(np.uint64),
            position_bits,
        )


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs without reading the original texts.

    Rows are numbered consecutively across shards. Returns the row indices in merged order and the LCP
    array, which holds each row's common prefix length with the previous row, capped at ``depth``.

    After pass ``h``, rows are grouped into blocks that share their first ``h`` bytes. A stable sort by
    BWT symbol then orders the rows that start one byte earlier by their first ``h + 1`` bytes.
    Only rows in a block that has just split can split another block, so only those are sorted again.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = np.empty(len(symbols), np.int64)
    for offset, transform in zip(
        lengths_to_offsets([len(bwt) for bwt in transforms]), transforms, strict=False
    ):
        lf_mapping[offset + np.argsort(transform, kind="stable")] = np.arange(
            offset, offset + len(transform)
        )

    symbol_order = np.argsort(symbols, kind="stable")
    rows = lf_mapping[symbol_order]
    block_ids = symbols[symbol_order]
    row_to_position = np.empty(len(rows), np.int32)
    row_to_position[rows] = np.arange(len(rows))
    lcp = np.full(len(rows), depth, np.min_scalar_type(depth))
    lcp[find_run_offsets(block_ids)[:-1]] = 0

    for prefix_length in range(1, depth):
        if not len(rows):
            break
        symbol_order = np.argsort(symbols.take(rows), kind="stable")
        rows = lf_mapping.take(rows.take(symbol_order))
        block_ids = block_ids.take(symbol_order)
        positions = np.sort(row_to_position.take(rows))
        row_to_position[rows] = positions
        was_boundary = lcp.take(positions) < prefix_length
        is_boundary = was_boundary.copy()
        is_boundary[1:] |= block_ids[1:] != block_ids[:-1]
        new_boundaries = np.flatnonzero(is_boundary & ~was_boundary)
        lcp[positions[new_boundaries]] = prefix_length

        old_block_ids = np.cumsum(was_boundary)
        has_split = np.zeros(old_block_ids[-1] + 1, bool)
        has_split[old_block_ids[new_boundaries]] = True
        active_indices = np.flatnonzero(has_split.take(old_block_ids))
        rows = rows.take(active_indices)
        block_ids = np.cumsum(is_boundary.take(active_indices), dtype=np.int32)

    interleave = np.empty(len(symbols), np.int64)
    interleave[row_to_position] = np.arange(len(symbols))
    return interleave, lcp


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each position in ``starts`` to the earliest one in ``starts`` with the same ``length``-byte substring.

    ``data`` holds concatenated texts delimited by ``offsets``. Substrings must not cross a text boundary.
    """
    transforms, suffix_arrays = [], []
    for start_row, end_row in iter_chunk_ranges(offsets, _SHARD_BYTES):
        shard = data[offsets[start_row] : offsets[end_row]]
        suffix_array = build_suffix_array(shard, length)
        transforms.append(shard[suffix_array - 1])
        suffix_arrays.append(suffix_array + offsets[start_row])
    interleave, lcp = merge(transforms, length)

    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    positions = np.concatenate(suffix_arrays)[interleave]
    start_mask = is_start[positions]
    positions = positions[start_mask]
    run_offsets = find_run_offsets(np.cumsum(lcp < length)[start_mask])
    first_occurrences = np.empty(len(data), np.int64)
    first_occurrences[positions] = np.repeat(
        np.minimum.reduceat(positions, run_offsets[:-1]), np.diff(run_offsets)
    )
    return first_occurrences[starts]
