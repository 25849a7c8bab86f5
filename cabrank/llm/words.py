"""Compute 64-bit hashes of the words and word n-grams in a batch of texts.

A word is a run of bytes other than ASCII whitespace, with A-Z lowercased. The collision probability
for two distinct words or n-grams is about 2^-64.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cabrank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
    unpack_binary,
)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it. Null texts have no words."""
    data, offsets = unpack_binary(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return _hash_slices(sliding_uint64(data), starts, lengths), np.searchsorted(
        starts, offsets
    )


def _hash_slices(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice by summing the hashes of its 8-byte lanes, each keyed by the remaining byte count."""

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(lanes[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_lanes(starts, lengths)
    long_slice_ids = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_slice_ids] - 1) // 8
    slice_ids = np.repeat(long_slice_ids, extra_lane_counts)
    lane_offsets = 8 * concat_ranges(1, extra_lane_counts)
    np.add.at(
        hashes,
        slice_ids,
        hash_lanes(starts[slice_ids] + lane_offsets, lengths[slice_ids] - lane_offsets),
    )
    return hashes


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram with one more word appended."""
    return mix64(ngram_hashes * GOLDEN_GAMMA + word_hashes)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    A text with fewer words yields a single shingle of all its words. A text without words yields none.
    """
    words, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    word_counts = np.repeat(lengths, shingle_counts)
    shingles = words[starts]
    for step in range(1, width):
        np.copyto(
            shingles,
            extend(shingles, words.take(starts + step, mode="clip")),
            where=word_counts > step,
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
