"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the words from ``words.hash_words`` followed by an end token, which also serves as the context
of a text's first word. All training n-grams are counted without pruning, so the filter
(see ``bloom``) grows by about two bytes per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10, when

from cabrank.functions.numbers import sum_columns, total
from cabrank.llm import exchange
from cabrank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    unique_counts,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    split_batches,
    unpack_binary,
)
from cabrank.llm.bloom import LogFrequencyFilter
from cabrank.llm.staging import estimate_memory_bytes, materialize
from cabrank.llm.words import extend, hash_words
from cabrank.operators.skew import ensure_parallelism

_END_TOKEN_HASH = GOLDEN_GAMMA
_BYTES_PER_TOKEN = 6
_UNIGRAM_FLAG = np.uint64(1)
_SEGMENTS_SCHEMA = "bucket long, size long, words binary, tokens long, kinds long"
_SCORES_SCHEMA = "doc_id long, n_tokens long, score double"
_DEFAULT_FILTER = LogFrequencyFilter()


@dataclass(frozen=True)
class _ModelSpec:
    """The model parameters a task needs for scoring, excluding the filter's bit array."""

    filter: LogFrequencyFilter
    order: int
    buckets: int
    tokens: int
    kinds: int

    def probe(
        self,
        filter_words: np.ndarray,
        offsets: np.ndarray,
        segment_ids: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        return self.filter.probe(
            filter_words,
            offsets,
            segment_ids,
            keys.astype(np.uint32),
            int(self.filter.levels(self.tokens)),
        )

    def scores(
        self,
        docs: pa.Table,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
        weight: float,
    ) -> pa.Table:
        """Score texts by interpolating from low to high n-gram order. ``lookup_levels`` maps sorted keys to levels."""
        ngrams, offsets = _hash_ngrams(docs["text"], self.order)
        keys, inverse_indices = np.unique(ngrams.ravel(), return_inverse=True)
        counts = self.filter.counts(lookup_levels(keys))[inverse_indices].reshape(
            ngrams.shape
        )
        probabilities = np.minimum((counts[0] + 1) / (self.tokens + self.kinds + 1), 1)
        for context_length in range(1, self.order):
            context_counts = np.roll(counts[context_length - 1], 1)
            context_counts[offsets[:-1]] = counts[0][offsets[1:] - 1]
            # An n-gram is no more frequent than its prefix or suffix, so capping its count removes most false positives.
            counts[context_length] = np.minimum(
                counts[context_length],
                np.minimum(context_counts, counts[context_length - 1]),
            )
            probabilities += (
                weight
                * (context_counts > 0)
                * (
                    counts[context_length] / np.maximum(context_counts, 1)
                    - probabilities
                )
            )
        scores = np.add.reduceat(np.log10(probabilities), offsets[:-1])
        return pa.table(
            {"doc_id": docs["doc_id"], "n_tokens": np.diff(offsets), "score": scores}
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram language model backed by a partitioned Bloom filter of ``size`` bytes.

    ``segments`` is a materialized DataFrame with the filter's bit array (``words``) for each ``bucket``.
    """

    segments: DataFrame
    size: int
    shape: _ModelSpec

    def score(
        self, docs: DataFrame, weight: float = 0.3, broadcast_bytes: int = 192 << 20
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``score`` (the log10 probability of the full ``text``) for each row.

        Each token starts from its add-one unigram probability. Each longer context seen in training is then
        interpolated in with ``weight`` (Jelinek-Mercer smoothing). A null or blank text is a single end token.
        Rows with null ids and duplicate rows are scored normally.

        A filter of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. A larger filter stays partitioned,
        and the n-grams are shuffled to its segments. Both strategies produce the same scores.
        """
        if not 0 <= weight < 1:
            raise ValueError("the weight must be in [0, 1)")
        score_fn = (
            self._score_in_place
            if self.size <= broadcast_bytes
            else self._score_by_exchange
        )
        return score_fn(_select_texts(docs), weight)

    def _score_in_place(self, texts: DataFrame, weight: float) -> DataFrame:
        spec = self.shape
        segment_lengths = np.zeros(spec.buckets, np.int64)
        for bucket, size_bytes in self.segments.select("bucket", "size").collect():
            segment_lengths[bucket] = size_bytes // 8
        offsets = lengths_to_offsets(segment_lengths)
        filter_words = np.empty(offsets[-1], np.uint64)
        for bucket, segment_data in self.segments.select(
            "bucket", "words"
        ).toLocalIterator():
            filter_words[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
                segment_data, np.uint64
            )
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            (filter_words, offsets)
        )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            return spec.probe(
                *broadcast_filter.value,
                exchange.assign_buckets(keys, spec.buckets),
                keys,
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(
                batches, "text", exchange.SHARD_BYTES // spec.order
            ):
                yield from spec.scores(
                    pa.table(batch), lookup_levels, weight
                ).to_batches()

        return ensure_parallelism(texts).mapInArrow(score_batches, _SCORES_SCHEMA)

    def _score_by_exchange(self, texts: DataFrame, weight: float) -> DataFrame:
        spec = self.shape

        def get_distinct_ngrams(shard: pa.Table) -> exchange.Entries:
            return (
                unique_counts(_hash_ngrams(shard["text"], spec.order)[0].ravel())[0],
                {},
            )

        def probe_segment(bucket_requests: pa.Table, segment: pa.Table) -> pa.Table:
            (keys, offsets), (filter_words, _) = unpack_binary(
                bucket_requests["key"], np.uint32
            ), unpack_binary(segment["words"], np.uint64)
            levels = spec.probe(
                filter_words,
                np.array([0, len(filter_words)]),
                np.zeros(len(keys), np.int64),
                keys,
            )
            return pa.table(
                {
                    "bucket": bucket_requests["bucket"],
                    "level": pack_binary(levels, offsets),
                    "shard": bucket_requests["shard"],
                }
            )

        def score_shard(
            shard: pa.Table, shard_responses: dict[str, np.ndarray]
        ) -> pa.Table:
            return spec.scores(shard, lambda _: shard_responses["level"], weight)

        shards = exchange.shard_documents(texts, estimate_memory_bytes(texts, "text"))
        requests = exchange.scatter_requests(
            shards, get_distinct_ngrams, [], spec.buckets, np.uint32
        )
        cogrouped = requests.groupBy("bucket").cogroup(self.segments.groupBy("bucket"))
        responses = cogrouped.applyInArrow(
            probe_segment, exchange.message_schema("level")
        )
        return exchange.gather_responses(
            shards, responses, {"level": np.uint16}, score_shard, _SCORES_SCHEMA
        )


def fit_language_model(
    docs: DataFrame, order: int = 2, bloom_filter: LogFrequencyFilter = _DEFAULT_FILTER
) -> BloomLanguageModel:
    """Fit a model by counting all n-grams up to ``order`` in ``text``. Duplicate rows all count; input may be empty."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select(col("text").cast("binary"))
    num_buckets = exchange.bucket_count(
        order * estimate_memory_bytes(texts, "text") / _BYTES_PER_TOKEN
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", exchange.SHARD_BYTES):
            keys, counts = unique_counts(_hash_ngrams(batch["text"], order)[0].ravel())
            yield from exchange.deal(
                (keys, {"seen": counts.astype(np.uint32)}), num_buckets, np.uint32
            ).to_batches()

    def build_segment(table: pa.Table) -> pa.Table:
        keys, counts = (
            unpack_binary(table[name], np.uint32)[0] for name in ("key", "seen")
        )
        entries = np.sort(keys.astype(np.uint64) << 32 | counts)
        run_starts = find_run_offsets(entries >> 32)[:-1]
        totals = np.add.reduceat((entries & 0xFFFFFFFF).view(np.int64), run_starts)
        keys = entries[run_starts] >> 32
        segment_data = bloom_filter.segment(keys, totals).tobytes()
        unigram_counts = totals[keys & _UNIGRAM_FLAG > 0]
        segment = {
            "size": [len(segment_data)],
            "words": [segment_data],
            "tokens": [unigram_counts.sum()],
            "kinds": [len(unigram_counts)],
        }
        return pa.table({"bucket": table["bucket"][:1], **segment})

    partial_counts = ensure_parallelism(texts).mapInArrow(
        count_ngrams, "bucket long, key binary, seen binary"
    )
    segments = materialize(
        partial_counts.groupBy("bucket").applyInArrow(build_segment, _SEGMENTS_SCHEMA)
    )
    size_bytes, num_tokens, vocab_size = segments.agg(
        *sum_columns("size", "tokens", "kinds")
    ).first()
    return BloomLanguageModel(
        segments,
        size_bytes,
        _ModelSpec(bloom_filter, order, num_buckets, num_tokens, vocab_size),
    )


def unigram_baseline(docs: DataFrame, is_training: Column) -> DataFrame:
    """Compute exact add-one unigram scores as a baseline, trained on the rows where ``is_training`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and ``base_score``
    for each row. The score is the sum of log10((c + 1) / (N + V + 1)), where c is a token's count and V is the
    training vocabulary size. Nulls, blank texts and duplicates are handled as in ``BloomLanguageModel.score``.
    """

    def count_shard_tokens(shard: pa.Table) -> exchange.Entries:
        (tokens,), offsets = _hash_ngrams(shard["text"], 1)
        keys, inverse_indices = np.unique(tokens, return_inverse=True)
        training_mask = np.repeat(shard["is_training"].to_numpy(), np.diff(offsets))
        first_shard = np.full(len(keys), shard["shard"][0].as_py(), np.uint32)
        counts = np.bincount(
            inverse_indices[training_mask], minlength=len(keys)
        ).astype(np.uint64)
        return keys, {"seen": counts, "first_shard": first_shard}

    def compute_doc_stats(shard: pa.Table, totals: dict[str, np.ndarray]) -> pa.Table:
        (tokens,), offsets = _hash_ngrams(shard["text"], 1)
        counts = totals["seen"][np.unique(tokens, return_inverse=True)[1]]
        # Count each distinct training token in exactly one row of one shard, so the column sums to V.
        vocab_counts = np.zeros(len(shard), np.int64)
        vocab_counts[0] = np.sum(
            (totals["seen"] > 0) & (totals["first_shard"] == shard["shard"][0].as_py())
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "is_training": shard["is_training"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                "log_counts": np.add.reduceat(np.log10(counts + 1.0), offsets[:-1]),
                "kinds": vocab_counts,
            }
        )

    texts = _select_texts(docs, coalesce(is_training, lit(False)).alias("is_training"))
    size_bytes = estimate_memory_bytes(texts, "text")
    aggregations = {"seen": (np.add, np.uint64), "first_shard": (np.minimum, np.uint32)}
    aggregator = exchange.KeyedAggregator(
        aggregations, exchange.bucket_count(size_bytes / _BYTES_PER_TOKEN)
    )
    schema = "doc_id long, is_training boolean, n_tokens long, n_known long, log_counts double, kinds long"
    doc_stats = materialize(
        aggregator.run(
            exchange.shard_documents(texts, size_bytes),
            count_shard_tokens,
            compute_doc_stats,
            schema,
        )
    )
    num_tokens, vocab_size = doc_stats.agg(
        total(when(col("is_training"), col("n_tokens"))), total("kinds")
    ).first()
    base_score = col("log_counts") - col("n_tokens") * log10(
        lit(num_tokens + vocab_size + 1)
    )
    train_tokens = lit(num_tokens).cast("long").alias("train_tokens")
    return doc_stats.select(
        "doc_id", "n_tokens", "n_known", train_tokens, base_score.alias("base_score")
    )


def _select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("binary"), *extra_columns
    )


def _hash_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes and each text's token offsets.

    Row ``n - 1`` holds the hash of the n-gram ending at each token. The lowest bit is set only for unigrams.
    """
    word_hashes, offsets = hash_words(texts)
    tokens = np.insert(word_hashes, offsets[1:], _END_TOKEN_HASH)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[0] = tokens | _UNIGRAM_FLAG
    for lag in range(1, order):
        lagged_tokens = np.roll(tokens, lag)
        lagged_tokens[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        ] = _END_TOKEN_HASH
        ngrams[lag] = extend(ngrams[lag - 1], lagged_tokens) & ~_UNIGRAM_FLAG
    return ngrams, offsets
