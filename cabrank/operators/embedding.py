"""Embed text columns with a pluggable encoder.

An *encoder* is any picklable callable that takes a list of non-empty strings and returns a matrix
with one row per string. It runs on the executors, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, when, xxhash64

from cabrank.functions.vectors import DIMENSIONS
from cabrank.operators.matrices import piecewise, to_vectors, normalize_rows

Encoder = Callable[[list[str]], np.ndarray]

_TEXTS_PER_CALL = 512


@dataclass(frozen=True)
class WordHashEncoder:
    """Default feature-hashing encoder. It runs offline without a model and captures word overlap, not semantics.

    Each word is hashed to a few signed positions and weighted by its log term frequency. Using several
    positions prevents a single collision from making two words look similar. Case and Unicode form are
    normalized, and scripts without spaces are tokenized per character.
    """

    dimensions: int = DIMENSIONS
    positions_per_word: int = 8

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_ids, word_ids, hashes = _tokenize_words(pa.array(texts, pa.large_string()))
        pair_keys, term_counts = np.unique(
            text_ids * len(hashes) + word_ids, return_counts=True
        )
        text_ids, word_ids = np.divmod(pair_keys, max(len(hashes), 1))
        weights = 1.0 + np.log(term_counts)
        sums = np.zeros(len(texts) * self.dimensions)
        for _ in range(self.positions_per_word):
            hashes = pd.util.hash_array(hashes)
            positions = (hashes % self.dimensions).astype(np.int64)
            # Vary the magnitudes so that opposite signs do not cancel a short text to the zero vector.
            jitter = hashes.view(np.int64) / 2.0**65
            values = (np.sign(jitter) + jitter)[word_ids] * weights
            sums += np.bincount(
                text_ids * self.dimensions + positions[word_ids], values, len(sums)
            )
        return normalize_rows(sums.reshape(len(texts), self.dimensions))


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text id and word id of each word occurrence, and the sorted vocabulary hashes.

    Texts are split on whitespace first, so the expensive steps run only once per distinct token.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKD"))
    segmented = pc.replace_substring_regex(
        normalized, r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])", r" \1 "
    )
    token_words = pc.split_pattern_regex(segmented, r"[^\pL\pN\pM]+")
    words = pc.list_flatten(token_words)
    hashes, vocab_ids = np.unique(
        pd.util.hash_array(words.to_numpy(zero_copy_only=False)), return_inverse=True
    )
    vocab_ids[pc.binary_length(words).to_numpy() == 0] = -1

    occurrences = pa.ListArray.from_arrays(token_words.offsets, vocab_ids).take(
        encoded.indices
    )
    word_ids = pc.list_flatten(occurrences).to_numpy()
    text_ids = (
        pc.list_parent_indices(tokens)
        .take(pc.list_parent_indices(occurrences))
        .to_numpy()
    )
    return text_ids[word_ids >= 0], word_ids[word_ids >= 0], hashes


@dataclass
class SentenceModelEncoder:
    """A pretrained ``sentence-transformers`` model, loaded lazily in each task.

    The package and the model must be available on every executor. These models accept only a few
    hundred tokens, so longer texts are split into chunks and the chunk embeddings are averaged.
    """

    model: str = "all-MiniLM-L6-v2"

    @cached_property
    def _loaded(self):
        from sentence_transformers import SentenceTransformer

        return SentenceTransformer(self.model)

    def __getstate__(self) -> dict:
        """Pickle only the model name, so a loaded model is never sent to the executors."""
        return {"model": self.model}

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        tokenizer = self._loaded.tokenizer
        max_tokens = self._loaded.max_seq_length - tokenizer.num_special_tokens_to_add()
        spans = tokenizer(
            list(texts), add_special_tokens=False, return_offsets_mapping=True
        )["offset_mapping"]
        chunks, first_chunk_indices = [], []
        for text, token_spans in zip(texts, spans):
            boundaries = [
                0,
                *(start for start, _ in token_spans[max_tokens::max_tokens]),
                len(text),
            ]
            first_chunk_indices.append(len(chunks))
            chunks += [
                text[start:end] for start, end in zip(boundaries, boundaries[1:])
            ]
        weighted = (
            normalize_rows(self._loaded.encode(chunks))
            * np.c_[[len(chunk) for chunk in chunks]]
        )
        return normalize_rows(np.add.reduceat(weighted, first_chunk_indices))


def embed(
    text: Column | str,
    encoder: Encoder = WordHashEncoder(),
    dimensions: int = DIMENSIONS,
) -> Column:
    """Return the embedding of each text, or a zero vector for null or empty text.

    The job fails if the encoder returns the wrong shape or non-finite values, so invalid vectors are
    never written to a table.
    """

    @arrow_udf("array<float>")
    @piecewise
    def embedding(texts: pa.Array) -> pa.Array:
        unique_texts = pc.unique(texts.filter(pc.not_equal(texts, "")))
        vectors = np.zeros((len(unique_texts) + 1, dimensions), np.float32)
        for start in range(0, len(unique_texts), _TEXTS_PER_CALL):
            batch = unique_texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encoded = np.asarray(encoder(batch), np.float32)
            if encoded.shape != (len(batch), dimensions):
                raise ValueError(
                    f"expected {len(batch)} vectors of {dimensions} values, got {encoded.shape}"
                )
            if not np.isfinite(encoded).all():
                raise ValueError("the encoder returned values that are not finite")
            vectors[start : start + len(batch)] = encoded
        return to_vectors(
            vectors[pc.index_in(texts, unique_texts).fill_null(-1).to_numpy()]
        )

    return embedding(text)


def grouped_random_vector(
    row_id: Column,
    group: Column,
    centroid_stddev: float,
    noise_stddev: Column,
    dimensions: int,
    seed: int,
) -> Column:
    """Generate a unit vector from the group's random centroid plus Gaussian noise. A null group's centroid is zero."""

    def randn(seeds: pa.Array) -> np.ndarray:
        """Generate deterministic standard normal samples for each seed using the Box-Muller transform."""
        counters = seeds.to_numpy()[:, None] + np.arange(2 * dimensions)
        uniform = ((pd.util.hash_array(counters.ravel()) >> 12) + 0.5).reshape(
            counters.shape
        ) / 2.0**52
        return np.sqrt(-2.0 * np.log(uniform[:, :dimensions])) * np.cos(
            2.0 * np.pi * uniform[:, dimensions:]
        )

    @arrow_udf("array<float>")
    def sample(
        group_seed: pa.Array,
        group_scale: pa.Array,
        row_seed: pa.Array,
        noise_scale: pa.Array,
    ) -> pa.Array:
        return to_vectors(
            normalize_rows(
                randn(group_seed) * np.c_[group_scale]
                + randn(row_seed) * np.c_[noise_scale]
            )
        )

    group_scale = when(group.isNull(), 0.0).otherwise(centroid_stddev)
    return sample(
        xxhash64(lit(seed), group),
        group_scale,
        xxhash64(row_id, lit(seed)),
        noise_stddev,
    )
