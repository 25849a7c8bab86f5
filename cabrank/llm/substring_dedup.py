"""Exact deduplication of long substrings by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``min_bytes`` bytes within one document. Refining a single corpus-wide
interleave would shuffle every byte ``min_bytes`` times, so Spark first partitions the problem into
independent merges that each fit in a task:

1. A window's *anchor* is its substring with the smallest hash (Schleimer et al., "Winnowing", 2003).
   Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
2. The remaining windows are partitioned by ``home``, which identifies one of the text chunks containing
   their anchor. Adjacent windows of a duplicated passage share this key and are shuffled as one excerpt.
3. Each task builds BWTs over shards of its excerpts and merges them (see ``bwt``). In every interval
   of rows with a common prefix of ``min_bytes``, all windows but the earliest are duplicates.
4. A hot anchor is salted across several merges. The first occurrences from those merges are
   reprocessed, with the whole window as the anchor, until all candidates have been compared.

Hashes are used only for partitioning. The merge identifies duplicates by comparing the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cabrank.llm import bwt
from cabrank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    numbers,
    pack_binary,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
    rebatch_by_key,
)
from cabrank.llm.exchange import (
    SHARD_BYTES,
    Entries,
    KeyedAggregator,
    bucket_count,
    group_by_shard,
)
from cabrank.llm.numbering import SurrogateKeyMapper
from cabrank.llm.staging import (
    estimate_memory_bytes,
    materialize,
    transform_hot_keys,
    workspace,
)

# Inclusive range of UTF-8 continuation bytes.
_CONTINUATION_BYTES = (b"\x80", b"\xbf")

_WINDOWS_PER_CHUNK = 4096
_ANCHORS_PER_SHARD = 1_000_000

# Batch sizes that keep each step's arrays in the CPU cache.
_SCAN_BYTES = 32 << 10
_MERGE_BYTES = 128 << 10


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, merge_copies: int = 512
) -> DataFrame:
    """Find the byte ranges covered by substrings of ``min_bytes`` that also occur earlier in the corpus.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same document; occurrences
    may overlap. Returns ``doc_id`` and ``spans``, the sorted maximal ranges (``start``, ``end``) of
    duplicated UTF-8 bytes. Documents without spans are omitted.

    Null and short texts have no spans, and rows with a null id are ignored. Identical rows do not count
    as earlier occurrences of each other. Different texts sharing an id are separate documents, ordered
    by hash. ``merge_copies`` is the number of occurrences of an anchor sent to one merge; it bounds
    memory use and does not affect the result.
    """
    if min_bytes < 1 or merge_copies < 4:
        raise ValueError("min_bytes must be at least 1 and merge_copies at least 4")
    key_mapper = SurrogateKeyMapper.of(docs)
    with workspace(docs.sparkSession) as stage:
        chunks = _pieces(key_mapper.apply(docs), min_bytes)
        search = _SubstringSearch(min_bytes, math.ceil(0.4 * min_bytes), merge_copies)
        all_spans = pass_spans = stage(
            search.run(chunks, estimate_memory_bytes(docs, "text"))
        )
        search = _SubstringSearch(min_bytes, min_bytes, merge_copies)
        while pending_bytes := estimate_memory_bytes(
            chunks := pass_spans.filter("NOT repeated").select(chunks.columns), "bytes"
        ):
            pass_spans = stage(search.run(chunks, pending_bytes))
            all_spans = all_spans.union(pass_spans)
        return key_mapper.restore(
            materialize(_merge_spans(all_spans.filter("repeated"))), "doc_id"
        )


def substring_dedup_report(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` (see ``find_repeated_spans``) and the ``kept`` bytes for each row.

    Null text is treated as empty. A span can end mid-character, so ``kept`` may not be valid UTF-8.
    """
    df = (
        _with_spans(docs.select("doc_id", "text"), min_bytes)
        .select("row.*", "spans")
        .withColumn("bytes", _text_as_utf8())
    )
    spans = coalesce("spans", array().cast(df.schema["spans"].dataType))
    return df.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("bytes"), spans).cast("binary").alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every character of ``text`` that overlaps a span from ``find_repeated_spans``.

    All rows and columns are preserved. Null texts and texts without duplicates are unchanged.
    """
    df = _with_spans(docs, min_bytes)
    data = col("bytes")

    def find_char_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        boundaries = (
            when(~_slice_bytes(data, pos, pos + 1).between(*_CONTINUATION_BYTES), pos)
            for pos in candidates
        )
        return coalesce(*boundaries, offset)

    def expand_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["end"], 1).alias("end"),
        )

    df = df.withColumn("bytes", col("row.text").cast("binary")).withColumn(
        "spans", transform("spans", expand_span)
    )
    text = when(isnull("spans"), col("row.text")).otherwise(
        _remove_spans(data, col("spans"))
    )
    return df.select(col("row").withField("text", text).alias("row")).select("row.*")


def _with_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each input row as a ``row`` struct with its repeated ``spans`` (null if there are none)."""
    keyed_docs = SurrogateKeyMapper.of(docs).apply(docs)
    return keyed_docs.join(
        find_repeated_spans(keyed_docs, min_bytes), "doc_id", "left"
    ).select("row", "spans")


def _text_as_utf8() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    return array_join(
        zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(data, start, end).cast("string"),
        ),
        "",
    )


def _pieces(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split the texts into short, overlapping chunks so that each window is contained in exactly one."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), _text_as_utf8().alias("bytes")
    )
    # Duplicate rows do not affect the spans, but would all be sent to the same merge.
    texts = transform_hot_keys(texts, "doc_id", lambda df: df.distinct()).filter(
        length("bytes") >= min_bytes
    )
    starts = sequence(
        lit(0).cast("long"), length("bytes") - min_bytes, lit(_WINDOWS_PER_CHUNK)
    )
    chunk = _slice_bytes(
        col("bytes"), col("start"), col("start") + _WINDOWS_PER_CHUNK + min_bytes - 1
    )
    return texts.withColumn("start", explode(starts)).select(
        "doc_id", "start", chunk.alias("bytes")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.select(
        "doc_id", "start", "end", (col("start") > prev_max_end).alias("opens")
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        "doc_id", "run"
    )
    merged = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    return combined


@dataclass(frozen=True)
class _SubstringSearch:
    """A single search pass over chunks (``doc_id``, ``start``, ``bytes``) with a fixed anchor length."""

    window: int
    anchor: int
    merge_copies: int

    def run(self, chunks: DataFrame, total_bytes: int) -> DataFrame:
        """Return the ``repeated`` spans, plus the unresolved windows as chunks for the next pass."""
        bytes_per_anchor = (self.window - self.anchor + 2) // 2
        labelled = chunks.withColumn("label", xxhash64("start", "doc_id"))
        shards = group_by_shard(
            labelled,
            total_bytes,
            min(SHARD_BYTES, _ANCHORS_PER_SHARD * bytes_per_anchor),
        )
        aggregations = {"copies": (np.add, np.uint32), "home": (np.minimum, np.uint64)}
        excerpts = KeyedAggregator(
            aggregations, bucket_count(total_bytes / bytes_per_anchor)
        ).run(
            shards,
            self._entries,
            self._excerpts,
            "home long, split boolean, doc_id long, start long, bytes binary",
        )
        partitioned = excerpts.repartition("home").sortWithinPartitions("home")
        return partitioned.mapInArrow(
            self._merge_all,
            "doc_id long, start long, end long, repeated boolean, bytes binary",
        )

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the anchor hash, chunk index, start offset and window count for each run of windows sharing an anchor."""
        results = []
        for start, end in iter_chunk_ranges(offsets, _SCAN_BYTES):
            local_offsets = offsets[start : end + 1] - offsets[start]
            lanes = sliding_uint64(data[offsets[start] : offsets[end]]) << max(
                0, 64 - 8 * self.anchor
            )
            hashes = _sliding_reduce(lanes, 8, self.anchor, _combine_hashes)
            # Break ties by leftmost position, so that two equal windows never share an anchor occurrence.
            ranks = hashes * GOLDEN_GAMMA >> 32 << 32 | np.arange(
                len(hashes), dtype=np.uint64
            )
            min_ranks = _sliding_reduce(
                ranks, 1, self.window - self.anchor + 1, np.minimum
            )

            start_limits = local_offsets[1:] - self.window + 1
            run_offsets = np.sort(
                np.concatenate(
                    [find_run_offsets(min_ranks), local_offsets[:-1], start_limits]
                )
            )
            starts = run_offsets[:-1]
            counts = np.diff(run_offsets)
            chunk_idx = np.searchsorted(local_offsets[:-1], starts, "right") - 1
            is_valid = (counts > 0) & (starts < start_limits[chunk_idx])
            anchors = mix64(hashes[min_ranks[starts[is_valid]] & 0xFFFFFFFF])
            results.append(
                (
                    anchors,
                    chunk_idx[is_valid] + start,
                    starts[is_valid] + offsets[start],
                    counts[is_valid],
                )
            )
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def _entries(self, shard: pa.Table) -> Entries:
        anchors, chunk_idx, _, _ = self._anchors(*unpack_binary(shard["bytes"]))
        order = np.argsort(anchors)
        run_offsets = find_run_offsets(anchors[order])
        partition_keys = np.minimum.reduceat(
            shard["label"].to_numpy().view(np.uint64)[chunk_idx[order]],
            run_offsets[:-1],
        )
        return anchors[order[run_offsets[:-1]]], {
            "copies": np.diff(run_offsets).astype(np.uint32),
            "home": partition_keys,
        }

    def _excerpts(
        self, shard: pa.Table, anchor_stats: dict[str, np.ndarray]
    ) -> pa.Table:
        data, offsets = unpack_binary(shard["bytes"])
        doc_ids, doc_offsets, labels = numbers(shard, "doc_id", "start", "label")
        anchors, chunk_idx, starts, counts = self._anchors(data, offsets)
        anchor_idx = np.unique(anchors, return_inverse=True)[1]
        occurrences = anchor_stats["copies"][anchor_idx]
        # Round up to a power of two, so that adjacent anchors with similar counts are salted the same way.
        num_salts = np.exp2(
            np.ceil(np.log2(np.maximum(occurrences / self.merge_copies, 1)))
        ).astype(np.uint64)
        partition_keys = (
            anchor_stats["home"][anchor_idx]
            + num_salts
            + labels.view(np.uint64)[chunk_idx] % num_salts
        )

        run_offsets = find_run_offsets(
            chunk_idx, partition_keys, num_salts, occurrences > 1
        )
        is_candidate = occurrences[run_offsets[:-1]] > 1
        run_starts = run_offsets[:-1][is_candidate]
        lengths = (
            np.add.reduceat(counts, run_offsets[:-1])[is_candidate] + self.window - 1
        )
        chunk_idx = chunk_idx[run_starts]
        starts = starts[run_starts]
        return pa.table(
            {
                "home": partition_keys[run_starts].view(np.int64),
                "split": num_salts[run_starts] > 1,
                "doc_id": doc_ids[chunk_idx],
                "start": doc_offsets[chunk_idx] + starts - offsets[chunk_idx],
                "bytes": pack_binary(
                    data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
            }
        )

    def _merge_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["home"]):
            group_offsets = find_run_offsets(batch["home"].to_numpy())
            for start, end in iter_chunk_ranges(
                unpack_binary(batch["bytes"])[1][group_offsets], _MERGE_BYTES
            ):
                excerpts = batch.slice(
                    group_offsets[start], group_offsets[end] - group_offsets[start]
                )
                yield self._merge(
                    excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
                )

    def _merge(self, excerpts: pa.Table) -> pa.RecordBatch:
        data, offsets = unpack_binary(excerpts["bytes"])
        doc_ids, doc_offsets, is_salted = numbers(excerpts, "doc_id", "start", "split")
        counts = np.diff(offsets) - self.window + 1
        windows = concat_ranges(offsets[:-1], counts)
        first_occurrences = bwt.find_first_occurrences(
            data, offsets, windows, self.window
        )

        byte_to_excerpt = np.repeat(np.arange(len(counts)), np.diff(offsets))
        shifts = doc_offsets - offsets[:-1]
        excerpt_idx = byte_to_excerpt[windows]
        first_excerpt_idx = byte_to_excerpt[first_occurrences]
        starts = windows + shifts[excerpt_idx]
        is_repeated = (doc_ids[excerpt_idx] != doc_ids[first_excerpt_idx]) | (
            starts != first_occurrences + shifts[first_excerpt_idx]
        )
        is_unresolved = (first_occurrences == windows) & is_salted[excerpt_idx]

        run_offsets = find_run_offsets(excerpt_idx, is_repeated, is_unresolved)
        should_emit = (is_repeated | is_unresolved)[run_offsets[:-1]]
        run_starts = run_offsets[:-1][should_emit]
        lengths = np.diff(run_offsets)[should_emit] + self.window - 1
        payload_lengths = lengths * is_unresolved[run_starts]
        return pa.record_batch(
            {
                "doc_id": doc_ids[excerpt_idx[run_starts]],
                "start": starts[run_starts],
                "end": starts[run_starts] + lengths,
                "repeated": is_repeated[run_starts],
                "bytes": pack_binary(
                    data[concat_ranges(windows[run_starts], payload_lengths)],
                    lengths_to_offsets(payload_lengths),
                ),
            }
        )
