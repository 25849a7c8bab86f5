"""Pack documents into fixed-length token sequences, each with a target mixture of sources.

Every source is a queue of tokens, and ``round_robin`` schedules how many of them go to each sequence. Texts
are tokenized map-side and never shuffled. The token ids are shuffled once, directly to the *block* of
consecutive sequences that they belong to. Blocks are equally sized regardless of skew in source or
document size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, spark_partition_id

from cabrank.llm.arrays import (
    lengths_to_offsets,
    numbers,
    pack_binary,
    concat_ranges,
    split_batches,
    unpack_binary,
)
from cabrank.llm.round_robin import RoundRobinScheduler
from cabrank.llm.staging import broadcast_or_salted_join, materialize
from cabrank.llm.tokenizing import TextEncoder, token_id_dtype
from cabrank.operators.skew import ensure_parallelism

_TEXT_BATCH_BYTES = 48 << 20

_TOKENS_SCHEMA = (
    "run int, queue int, position long, doc_id long, doc_tokens long, ids binary"
)
_FRAGMENTS_SCHEMA = "block long, queue int, position long, doc_id long, doc_tokens long, start long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    eos_id: int = 0,
    max_sources: int = 256,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``source``, ``text``) exactly once, splitting documents as needed.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian uint32) and ``pieces``, which give the
    position of each span in its document (``start``) and in the sequence (``offset``). Only the last
    sequence can be short. It is padded with ``eos_id`` unless its length is a power of two.

    ``weights`` are the target token proportions. They hold in every sequence, to within a few tokens, among
    the sources that are not yet exhausted; sources without a weight come last. The default targets are the
    corpus's own proportions, the only mixture that holds through the final sequence. In that case the
    ``max_sources`` sources with the most documents each get a queue and all others share one.

    Documents keep their input order within a queue, and each ends with ``eos_id``. A null or empty text yields
    just that token, a null source is treated as a regular source, and duplicate rows and null ids are packed as is.
    """
    if sequence_length < 1 or (weights and min(weights.values()) <= 0):
        raise ValueError("the length and all weights must be positive")
    docs = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    sources = list(weights) if weights else _largest_sources(docs, max_sources)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = token_id_dtype(tokenizer_json, eos_id)
    tokens = materialize(_tokenize(docs, sources, tokenizer_json, dtype, eos_id))

    # One row per task and queue, so this window stays small regardless of how many documents a source has.
    runs = tokens.groupBy("queue", "run").agg(F.sum("doc_tokens").alias("tokens"))
    run_offset = F.sum("tokens").over(Window.partitionBy("queue").orderBy("run")) - col(
        "tokens"
    )
    runs = materialize(runs.withColumn("ahead", run_offset))
    queue_sizes = dict(runs.groupBy("queue").sum("tokens").collect())
    schedule = RoundRobinScheduler.of(
        queue_sizes, dict(enumerate(weights.values())) if weights else queue_sizes
    )

    packer = _BlockPacker(
        schedule,
        sequence_length,
        math.ceil(block_tokens / sequence_length) * sequence_length,
        dtype,
        eos_id,
    )
    queued_tokens = broadcast_or_salted_join(tokens, runs, ["queue", "run"]).withColumn(
        "position", col("ahead") + col("position")
    )
    fragments = queued_tokens.drop("run", "tokens", "ahead").mapInArrow(
        packer.cut, _FRAGMENTS_SCHEMA
    )
    return fragments.groupBy("block").applyInArrow(
        lambda block: packer.fill(block), _SEQUENCES_SCHEMA
    )


def _largest_sources(docs: DataFrame, limit: int) -> list[str | None]:
    return [
        source
        for source, _ in docs.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .take(limit)
    ]


def _tokenize(
    docs: DataFrame,
    sources: Sequence[str | None],
    tokenizer_json: str,
    dtype: np.dtype,
    eos_id: int,
) -> DataFrame:
    """Tokenize each document. ``position`` is its token offset within its queue and partition (``run``)."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value, dtype)
        queue_sizes = np.zeros(len(sources) + 1, np.int64)
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            queue_ids = (
                pc.index_in(batch["source"], pa.array(sources, pa.string()))
                .fill_null(len(sources))
                .to_numpy()
            )
            positions = np.empty(len(batch), np.int64)
            for queue_id in np.unique(queue_ids):
                queue_offsets = queue_sizes[queue_id] + lengths_to_offsets(
                    doc_tokens[queue_ids == queue_id]
                )
                positions[queue_ids == queue_id], queue_sizes[queue_id] = (
                    queue_offsets[:-1],
                    queue_offsets[-1],
                )
            yield pa.record_batch(
                {
                    "run": batch["run"],
                    "queue": queue_ids,
                    "position": positions,
                    "doc_id": batch["doc_id"],
                    "doc_tokens": doc_tokens,
                    "ids": pack_binary(
                        np.insert(ids, offsets[1:], eos_id),
                        lengths_to_offsets(doc_tokens),
                    ),
                }
            )

    prepared_docs = ensure_parallelism(docs).withColumns(
        {"run": spark_partition_id(), "text": make_valid_utf8("text")}
    )
    return prepared_docs.mapInArrow(tokenize, _TOKENS_SCHEMA)


@dataclass(frozen=True)
class _BlockPacker:
    """Packs sequences in independent blocks of ``size`` tokens."""

    schedule: RoundRobinScheduler
    length: int
    size: int
    dtype: np.dtype
    pad_id: int

    def _block_of(self, queue_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Binary-search for the last block that starts at or before each position in its queue."""
        blocks = np.zeros(len(queue_ids), np.int64)
        for bit in reversed(range((self.schedule.tokens // self.size).bit_length())):
            candidates = blocks + (1 << bit)
            blocks = np.where(
                self.schedule.positions(queue_ids, candidates * self.size) <= positions,
                candidates,
                blocks,
            )
        return blocks

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split documents into fragments at block boundaries."""
        for batch in batches:
            queue_ids, positions, doc_tokens = numbers(
                batch, "queue", "position", "doc_tokens"
            )
            first_blocks = self._block_of(queue_ids, positions)
            block_counts = (
                self._block_of(queue_ids, positions + doc_tokens - 1) - first_blocks + 1
            )
            rows = np.repeat(np.arange(len(batch)), block_counts)
            blocks = concat_ranges(first_blocks, block_counts)
            starts = np.maximum(
                self.schedule.positions(queue_ids[rows], blocks * self.size)
                - positions[rows],
                0,
            )
            ids, doc_offsets = unpack_binary(batch["ids"], self.dtype)
            fragment_offsets = np.append(doc_offsets[rows] + starts, len(ids))
            fragments = {
                "block": blocks,
                "queue": queue_ids[rows],
                "position": positions[rows] + starts,
                "doc_id": batch["doc_id"].take(rows),
                "doc_tokens": doc_tokens[rows],
                "start": starts,
                "ids": pack_binary(ids, fragment_offsets),
            }
            yield pa.record_batch(fragments).filter(np.diff(fragment_offsets) > 0)

    def fill(self, fragments: pa.Table) -> pa.Table:
        """Build one block's sequences by interleaving its queues according to the round-robin schedule."""
        fragments = fragments.sort_by(
            [("queue", "ascending"), ("position", "ascending")]
        )
        ids, fragment_offsets = unpack_binary(fragments["ids"], self.dtype)
        queue_ids, starts, doc_tokens = numbers(
            fragments, "queue", "start", "doc_tokens"
        )
        block_start = fragments["block"][0].as_py() * self.size
        sequence_offsets = np.append(np.arange(0, len(ids), self.length), len(ids))

        slice_starts, slice_lengths = [], []
        for queue_id, token_counts in self.schedule.turns(
            block_start, np.diff(sequence_offsets)
        ):
            slice_starts.append(
                fragment_offsets[np.searchsorted(queue_ids, queue_id)]
                + lengths_to_offsets(token_counts)[:-1]
            )
            slice_lengths.append(token_counts)
        gather_indices = concat_ranges(
            np.ravel(slice_starts, "F"), np.ravel(slice_lengths, "F")
        )

        is_piece_start = np.zeros(len(ids) + 1, bool)
        is_piece_start[fragment_offsets] = is_piece_start[np.ravel(slice_starts)] = True
        piece_starts = np.flatnonzero(is_piece_start[gather_indices])
        rows = (
            np.searchsorted(fragment_offsets, gather_indices[piece_starts], "right") - 1
        )
        pieces = {
            "doc_id": fragments["doc_id"].take(rows).combine_chunks(),
            "start": starts[rows]
            + gather_indices[piece_starts]
            - fragment_offsets[rows],
            "length": np.diff(piece_starts, append=len(ids)),
            "doc_tokens": doc_tokens[rows],
            "offset": piece_starts % self.length,
        }
        remainder = len(ids) % self.length
        padding = self.length - remainder if remainder.bit_count() > 1 else 0
        padded = np.pad(
            ids[gather_indices].astype("<u4"), (0, padding), constant_values=self.pad_id
        )
        piece_offsets = pa.array(
            np.searchsorted(piece_starts, sequence_offsets), pa.int32()
        )
        return pa.table(
            {
                "sequence_id": (block_start + sequence_offsets[:-1]) // self.length,
                "n_tokens": np.diff(sequence_offsets),
                "ids": pack_binary(
                    padded, np.append(sequence_offsets[:-1], len(padded))
                ),
                "pieces": pa.ListArray.from_arrays(
                    piece_offsets, pa.record_batch(pieces).to_struct_array()
                ),
            }
        )
