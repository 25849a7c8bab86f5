"""Adaptive prefix filtering for Jaccard similarity: the executor-side logic of ``jaccard_join``.

Shingles are sorted by ascending document frequency. If two sets meet the similarity threshold, their
prefixes of length ``size - overlap + m`` share at least ``m`` shingles, where ``overlap`` is the set's
minimum required overlap. A longer prefix costs more to match but leaves fewer candidate pairs to verify,
so ``m`` is chosen per document (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cabrank.llm.arrays import (
    lengths_to_offsets,
    unique_counts,
    numbers,
    find_run_offsets,
    unpack_binary,
    rebatch_by_key,
)
from cabrank.llm.components import find_local_roots
from cabrank.llm.exchange import Entries
from cabrank.llm.words import build_shingle_sets

# A tile holds the documents from two blocks of one ``home`` bucket, or one block if the block ids are equal.
TILE_KEYS = ("home", "low_block", "high_block")

SETS_SCHEMA = "doc_id long, size long, digest binary, matches int, prefix array<long>, shingles binary"
CANDIDATES_SCHEMA = (
    "home long, low_block long, high_block long, id long, partners binary"
)
EDGES_SCHEMA = "node long, root long, links long"

_PROFILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "matches": pa.int32(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)
_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class PrefixFilter:
    shingle_words: int
    threshold: Fraction
    max_matches: int

    def frequencies(self, shard: pa.Table) -> Entries:
        """Return the document frequency of each shingle within the shard."""
        shingles, counts = unique_counts(
            build_shingle_sets(shard["text"], self.shingle_words)[0]
        )
        return shingles, {"holders": counts.astype(np.uint32)}

    def profile(self, shard: pa.Table, totals: dict[str, np.ndarray]) -> pa.Table:
        """Build one ``SETS_SCHEMA`` row per document.

        Shingles unique to one document count towards ``size`` but are not stored. A document whose
        minimum prefix contains only unique shingles cannot match any other, so only its id and size are set.
        """
        shingles, offsets = build_shingle_sets(shard["text"], self.shingle_words)
        doc_freqs = totals["holders"][np.unique(shingles, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        singleton_counts = np.diff(lengths_to_offsets(doc_freqs == 1)[offsets])
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_prefix_lengths = sizes - min_overlaps + 1 - singleton_counts

        profiles = [{}] * len(shard)
        for row in np.flatnonzero((min_prefix_lengths > 0) & (sizes > 0)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            freq_order = np.argsort(doc_freqs[doc_slice], kind="stable")[
                singleton_counts[row] :
            ]
            shared_shingles = shingles[doc_slice][freq_order]
            required_matches = self.cheapest_matches(
                doc_freqs[doc_slice][freq_order], min_prefix_lengths[row]
            )
            profiles[row] = {
                "digest": hashlib.sha256(shingles[doc_slice]).digest()[:16],
                "matches": required_matches,
                "prefix": shared_shingles[
                    : min_prefix_lengths[row] + required_matches - 1
                ].view(np.int64),
                "shingles": shared_shingles.tobytes(),
            }
        columns = pa.Table.from_pylist(profiles, _PROFILE_SCHEMA).columns
        return pa.table(
            [shard["doc_id"], sizes, *columns],
            ["doc_id", "size", *_PROFILE_SCHEMA.names],
        )

    def cheapest_matches(self, doc_freqs: np.ndarray, shortest: int) -> int:
        """Return the required number of prefix matches ``m`` with the lowest estimated cost.

        ``doc_freqs`` holds the document frequencies of a set's shingles in prefix order, and ``shortest``
        is the minimum prefix length.

        Matching costs one step per posting, i.e. per other document containing each prefix shingle. A
        candidate needs ``m`` postings, which bounds the number of candidates, and verifying one costs a
        step per shingle.
        """
        postings = np.cumsum(doc_freqs[: shortest + self.max_matches - 1] - 1.0)[
            shortest - 1 :
        ]
        max_candidates = postings / np.arange(1, len(postings) + 1)
        return int(np.argmin(postings + max_candidates * len(doc_freqs))) + 1

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a ``CANDIDATES_SCHEMA`` row for each tile member that belongs to a candidate pair.

        Input prefixes must be sorted by tile and id. ``partners`` is a bitmap with one bit for each
        returned member of the tile.
        """
        for rows in rebatch_by_key(batches, TILE_KEYS):
            buckets, low, high, blocks, sizes, matches = numbers(
                rows, *TILE_KEYS, "block", "size", "matches"
            )
            prefixes, prefix_offsets = _flatten_lists(rows["prefix"])
            earlier_buckets, earlier_offsets = _flatten_lists(rows["earlier_homes"])
            candidate_indices, partner_bitmaps = [], []
            for start, end in pairwise(find_run_offsets(buckets, low, high).tolist()):
                size = sizes[start:end]
                block = blocks[start:end]
                required_matches = matches[start:end]
                size_mask = (
                    size[:, None] * self.threshold.denominator
                    >= size * self.threshold.numerator
                )
                block_mask = (block[:, None] != block) | (low[start] == high[start])
                pairs = np.array(
                    np.nonzero(np.triu(block_mask & size_mask & size_mask.T, 1))
                )
                pairs = pairs[
                    :,
                    _intersection_sizes(
                        earlier_buckets, earlier_offsets[start : end + 1], pairs
                    )
                    == 0,
                ]
                prefix_overlaps = _intersection_sizes(
                    prefixes, prefix_offsets[start : end + 1], pairs
                )
                pairs = pairs[:, prefix_overlaps >= required_matches[pairs].min(axis=0)]

                is_candidate = np.zeros(end - start, bool)
                is_candidate[pairs] = True
                output_indices = np.cumsum(is_candidate) - 1
                adjacency = np.zeros(
                    (output_indices[-1] + 1, output_indices[-1] + 1), bool
                )
                adjacency[*output_indices[pairs]] = True
                candidate_indices.append(start + np.flatnonzero(is_candidate))
                partner_bitmaps.extend(map(bytes, np.packbits(adjacency, axis=1)))
            members = rows.select([*TILE_KEYS, "id"]).take(
                np.concatenate(candidate_indices)
            )
            yield from members.append_column(
                "partners", pa.array(partner_bitmaps, pa.binary())
            ).to_batches()

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact Jaccard similarity and aggregate the resulting edges per tile.

        Yields an ``EDGES_SCHEMA`` row for each node with at least one edge, giving the smallest id in its
        connected component and its degree (weighted by ``copies``), both within the tile.
        """
        for rows in rebatch_by_key(batches, TILE_KEYS):
            ids, sizes, copies = numbers(rows, "id", "size", "copies")
            shingles, shingle_offsets = unpack_binary(rows["shingles"], np.uint64)
            partner_bitmaps, bitmap_offsets = unpack_binary(rows["partners"])
            roots = ids.copy()
            degrees = np.zeros(len(rows), np.int64)
            for start, end in pairwise(
                find_run_offsets(*numbers(rows, *TILE_KEYS)).tolist()
            ):
                packed = partner_bitmaps[
                    bitmap_offsets[start] : bitmap_offsets[end]
                ].reshape(end - start, -1)
                pairs = np.array(np.nonzero(np.unpackbits(packed, axis=1)))
                intersection = _intersection_sizes(
                    shingles, shingle_offsets[start : end + 1], pairs
                )
                union = sizes[start + pairs].sum(axis=0) - intersection
                pairs = pairs[
                    :,
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator,
                ]
                np.add.at(
                    degrees, start + pairs.ravel(), copies[start + pairs[::-1].ravel()]
                )
                roots[start:end] = ids[start + find_local_roots(end - start, *pairs)]
            yield pa.record_batch(
                {"node": ids, "root": roots, "links": degrees}
            ).filter(degrees > 0)


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the intersection size for each pair of sets, using bitmaps of the values found in multiple sets."""
    sizes = np.zeros(pairs.shape[1], np.int64)
    values = values[offsets[0] : offsets[-1]]
    if not len(sizes) or not len(values):
        return sizes
    order = np.argsort(values)
    counts = np.diff(find_run_offsets(values[order]))
    set_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    bits = np.repeat(np.arange(len(counts)), counts)
    num_words = len(counts) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1, num_words), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        set_indices * num_words + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    chunk_size = _WORDS_PER_CHUNK // num_words + 1
    for start in range(0, len(sizes), chunk_size):
        left, right = bitmaps.take(pairs[:, start : start + chunk_size], axis=0)
        sizes[start : start + chunk_size] = np.bitwise_count(left & right).sum(axis=1)
    return sizes
