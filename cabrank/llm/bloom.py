"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantized to a *level* (1 plus its logarithm), and the key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by ``d`` decays exponentially in ``d``.

The filter is partitioned into *segments*, each built by one task and sized for its own keys. All bits of
an entry are in one 64-bit word, so a probe is a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cabrank.llm.arrays import GOLDEN_GAMMA, mix64

_BITS_SET_PER_ENTRY = 5
_MAX_COUNT = 1 << 62


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Builds and probes filter segments. At 12 bits per entry, the false positive rate is about 1%."""

    base: float = 2.0
    bits_per_entry: int = 12

    def __post_init__(self) -> None:
        if self.base < 1.01 or self.bits_per_entry < 1:
            raise ValueError(
                "the base must be at least 1.01 and bits_per_entry at least 1"
            )

    def _floors(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        lower_bounds = [1]
        while lower_bounds[-1] < _MAX_COUNT:
            lower_bounds.append(
                min(math.ceil(lower_bounds[-1] * self.base), _MAX_COUNT)
            )
        return np.array(lower_bounds)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the midpoint of each level's range."""
        lower_bounds = self._floors().astype(np.float64)
        return np.concatenate(
            [[0], (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2]
        ).take(levels, mode="clip")

    def segment(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a segment, as an array of 64-bit words, from distinct 32-bit keys and their counts."""
        levels = self.levels(counts)
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_locate_entry(keys, level, np.uint64(len(words))))
        return words

    def probe(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        segment_ids: np.ndarray,
        keys: np.ndarray,
        top_level: int,
    ) -> np.ndarray:
        """Look up each key's level in its segment, where segment ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
        segment_sizes = np.diff(offsets).astype(np.uint64)
        levels = np.zeros(len(keys), np.uint16)
        active_indices = np.flatnonzero(segment_sizes[segment_ids])
        for level in range(1, top_level + 1):
            active_segments = segment_ids[active_indices]
            word_indices, masks = _locate_entry(
                keys[active_indices], level, segment_sizes[active_segments]
            )
            active_indices = active_indices[
                words[offsets[active_segments] + word_indices] & masks == masks
            ]
            levels[active_indices] = level
            if not len(active_indices):
                break
        return levels


def _locate_entry(
    keys: np.ndarray, level: int, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at ``level``, in a segment of ``num_words`` words."""
    hashes = mix64(keys.astype(np.uint64) | level << 32)
    mask_hashes = hashes * GOLDEN_GAMMA
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (mask_hashes >> (58 - 6 * bit) & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
