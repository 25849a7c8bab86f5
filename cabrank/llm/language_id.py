"""Language identification with a string kernel.

The *blended spectrum presence kernel* counts the distinct character n-grams, up to a maximum length,
that two texts share, normalised so that a text's self-similarity is 1 (Ionescu, Popescu and Cahill,
2014). A one-vs-rest kernel ridge regression is fitted for each language. The Nystrom method
approximates each with a few hundred landmark texts, so training sums small matrices on the
executors and the model has a fixed size. Prediction is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, struct, xxhash64

from cabrank.llm.arrays import (
    lengths_to_offsets,
    unique_counts,
    pack_binary,
    iter_chunk_ranges,
    unpack_binary,
)
from cabrank.llm.staging import workspace
from cabrank.operators.skew import ensure_parallelism
from cabrank.sources.inputs import create_local_df

UNDETERMINED = "und"

# Maximum n-grams per landmark, which bounds the model size. Those with the smallest hashes are kept.
_LANDMARK_GRAMS = 4096

# Text in an unseen script matches only on spaces, digits and punctuation, so its coverage stays below this value.
_COVERAGE_THRESHOLD = 0.3

_CHARS_PER_CHUNK = 1 << 20
_TEXTS_PER_MATMUL = 32
_NGRAMS_PER_MATMUL = 1 << 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLE_HASH_RANGE = 1 << 40
_TRAINING_PARTITIONS = 32
_MOMENTS_SCHEMA = "moments binary"


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear language classifier over character n-gram presence vectors.

    ``weights[g, l]`` sums the coefficients for language ``l`` over all landmarks containing n-gram ``grams[g]``.
    The kernel is an inner product of presence vectors, so the landmarks and their coefficients can be
    premultiplied into this single matrix.
    """

    languages: tuple[str, ...]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``coverage``.

        The score is the predicted language's fraction of all positive regression outputs. Coverage is the fraction
        of the text's n-grams found in any landmark. Ties go to the language that sorts first. Texts that are null
        or have no letters get ``und`` with both values at 0, as do all texts if the model is empty.
        """
        # Append a column of ones so that the same matrix product also counts in-vocabulary n-grams.
        augmented_weights = np.hstack(
            [self.weights, np.ones((len(self.grams), 1), np.float32)]
        )
        broadcast_model = spark.sparkContext.broadcast((self.grams, augmented_weights))
        labels = np.array([*self.languages, UNDETERMINED], object)
        max_ngram_length = self.longest

        @arrow_udf("lang_pred string, score double, coverage double")
        def classify(texts: pa.Array) -> pa.Array:
            vocabulary, weights = broadcast_model.value
            predictions = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            coverage = np.zeros(len(texts))
            for row_indices, spectra in (
                _iter_spectra(texts, max_ngram_length) if len(vocabulary) else ()
            ):
                product = _multiply_presence_vectors(
                    spectra, vocabulary, weights.__getitem__
                ).astype(np.float64)
                coverage[row_indices] = product[:, -1] / np.sqrt(
                    list(map(len, spectra))
                )
                outputs = product[:, :-1]
                positive_outputs = np.maximum(outputs, 0)
                predictions[row_indices] = outputs.argmax(axis=1)
                scores[row_indices] = positive_outputs.max(axis=1) / np.maximum(
                    positive_outputs.sum(axis=1), np.finfo(float).tiny
                )
            columns = {
                "lang_pred": pa.array(labels[predictions], pa.string()),
                "score": scores,
                "coverage": coverage,
            }
            return pa.record_batch(columns).to_struct_array()

        return classify(text.cast("binary"))


def fit_language_classifier(
    labelled_docs: DataFrame,
    max_ngram_length: int = 4,
    landmarks: int = 256,
    examples: int = 1000,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, using a random sample of about ``examples`` full texts per language.

    ``doc_id`` is used only for sampling. Rows with a null language or no letters are ignored, and texts
    are deduplicated within each language. The number of languages must not exceed ``landmarks``.
    """
    spark = labelled_docs.sparkSession
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_counts = (
        labelled_docs.groupBy("lang").count().orderBy("lang").take(landmarks + 1)
    )
    if len(language_counts) > landmarks:
        raise ValueError(
            f"every language needs a landmark, and there are more than {landmarks} languages"
        )
    languages = tuple(language for language, _ in language_counts)

    with workspace(spark) as stage:
        sample = stage(_sample_per_language(labelled_docs, language_counts, examples))
        landmark_spectra = _select_landmark_spectra(
            sample, landmarks // max(len(languages), 1), max_ngram_length
        )
        if not landmark_spectra:
            return LanguageClassifier(
                (),
                max_ngram_length,
                np.empty(0, np.uint32),
                np.empty((0, 0), np.float32),
            )
        vocabulary = np.unique(np.concatenate(landmark_spectra))
        landmark_bitmap = np.zeros(
            (len(vocabulary), (len(landmark_spectra) + 7) // 8), np.uint8
        )
        for index, spectrum in enumerate(landmark_spectra):
            landmark_bitmap[np.searchsorted(vocabulary, spectrum), index // 8] |= (
                0x80 >> index % 8
            )
        scales = np.array([len(spectrum) for spectrum in landmark_spectra]) ** -0.5
        moments = _compute_moments(
            sample,
            (vocabulary, landmark_bitmap, scales),
            len(languages),
            max_ngram_length,
        )

    landmark_kernel = np.vstack(
        [
            _compute_kernel(batch, vocabulary, landmark_bitmap, scales)
            for batch in batched(landmark_spectra, _TEXTS_PER_MATMUL)
        ]
    )
    normal_matrix = moments[:, : len(landmark_spectra)] + ridge * landmark_kernel
    coefficients = np.linalg.lstsq(
        normal_matrix, moments[:, len(landmark_spectra) :], rcond=1e-9
    )[0]
    weights = np.zeros((len(vocabulary), len(languages)), np.float32)
    for spectrum, scale, row in zip(
        landmark_spectra, scales, coefficients, strict=True
    ):
        weights[np.searchsorted(vocabulary, spectrum)] += scale * row
    return LanguageClassifier(languages, max_ngram_length, vocabulary, weights)


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``."""
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    predictions = texts.select(
        "doc_id", model.predict(docs.sparkSession, col("text")).alias("it")
    )
    return predictions.select("doc_id", "it.lang_pred", "it.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageClassifier,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    brief_characters: int = 200,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Short texts can match several languages, so a low
    score does not imply low quality. Texts shorter than ``brief_characters`` are therefore exempt from
    ``min_score`` if their script was seen in training. Texts that are null or have no letters are always dropped.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = docs.select(
        struct("*").alias("row"),
        model.predict(docs.sparkSession, col("text")).alias("it"),
    )
    is_exempt = (F.length("row.text") < brief_characters) & (
        col("it.coverage") >= _COVERAGE_THRESHOLD
    )
    is_accepted = col("it.lang_pred").isin(allowed_languages) & (
        (col("it.score") >= min_score) | is_exempt
    )
    return predictions.filter(is_accepted).select("row.*")


def ngram_spectrum(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct 32-bit n-gram hashes of the lowercased, space-padded text."""
    char_codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32) + 1
    spectrum = np.empty(0, np.uint32)
    for start in range(0, len(char_codes), _CHARS_PER_CHUNK):
        ngrams = [
            chunk := char_codes[start : start + _CHARS_PER_CHUNK + max_ngram_length - 1]
        ]
        for length in range(1, max_ngram_length):
            ngrams.append(ngrams[-1][:-1] * _HASH_MULTIPLIER + chunk[length:])
        spectrum, _ = unique_counts(np.concatenate([spectrum, *ngrams]))
    return spectrum


def _iter_spectra(
    texts: pa.Array, max_ngram_length: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield batches of row indices and spectra, skipping texts with no letters."""
    for start, end in iter_chunk_ranges(np.arange(len(texts) + 1), _TEXTS_PER_MATMUL):
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts[start:end].to_pylist()
        ]
        if valid_texts := {
            index: text
            for index, text in enumerate(decoded, start)
            if any(map(str.isalpha, text))
        }:
            yield list(valid_texts), [
                ngram_spectrum(text, max_ngram_length) for text in valid_texts.values()
            ]


def _multiply_presence_vectors(
    spectra: Sequence[np.ndarray],
    vocabulary: np.ndarray,
    get_matrix_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply unit-length presence vectors by a matrix with one row per n-gram, reading only the rows needed."""
    sizes = np.array([len(spectrum) for spectrum in spectra])
    ngrams = np.concatenate(spectra)
    vocab_indices = np.searchsorted(vocabulary, ngrams)
    is_known = vocabulary.take(vocab_indices, mode="clip") == ngrams
    is_used = np.zeros(len(vocabulary), bool)
    is_used[vocab_indices[is_known]] = True
    used_indices = np.flatnonzero(is_used)
    presence = np.zeros((len(spectra), len(used_indices)), np.float32)
    presence[
        np.repeat(np.arange(len(spectra)), sizes)[is_known],
        np.cumsum(is_used)[vocab_indices[is_known]] - 1,
    ] = 1
    chunks = [
        slice(start, start + _NGRAMS_PER_MATMUL)
        for start in range(0, len(used_indices) + 1, _NGRAMS_PER_MATMUL)
    ]
    return (
        sum(
            presence[:, chunk] @ get_matrix_rows(used_indices[chunk])
            for chunk in chunks
        )
        / np.sqrt(sizes)[:, None]
    )


def _compute_kernel(
    spectra: Sequence[np.ndarray],
    vocabulary: np.ndarray,
    landmark_bitmap: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Compute the text-landmark kernel matrix. ``landmark_bitmap`` has one row per n-gram and one bit per landmark."""

    def unpack_landmark_rows(row_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            landmark_bitmap[row_indices], axis=1, count=len(scales)
        ).astype(np.float32)

    return (
        _multiply_presence_vectors(spectra, vocabulary, unpack_landmark_rows) * scales
    )


def _sample_per_language(
    labelled_docs: DataFrame, language_counts: Sequence[tuple[str, int]], examples: int
) -> DataFrame:
    """Draw a stratified sample of distinct texts, with a language index (``label``) and a hash sort key (``lot``)."""
    fractions = [
        (language, label, examples / count)
        for label, (language, count) in enumerate(language_counts)
    ]
    fractions = create_local_df(
        labelled_docs.sparkSession,
        fractions,
        {"lang": "string", "label": "int", "share": "double"},
    )
    candidates = labelled_docs.select(
        "doc_id", "lang", col("text").cast("binary")
    ).join(broadcast(fractions), "lang")
    sample = candidates.filter(
        pmod(xxhash64("doc_id", "text"), lit(_SAMPLE_HASH_RANGE))
        < col("share") * _SAMPLE_HASH_RANGE
    )
    return (
        sample.select("label", "text")
        .distinct()
        .withColumn("lot", xxhash64("label", "text"))
    )


def _select_landmark_spectra(
    sample: DataFrame, landmarks_per_language: int, max_ngram_length: int
) -> list[np.ndarray]:
    """Return the truncated spectra of the texts with the smallest ``lot`` hashes in each language."""
    hashes_by_label = groupby(
        sorted(sample.select("label", "lot").collect()), key=lambda row: row.label
    )
    landmark_texts = sample.filter(
        col("lot").isin(
            [
                row.lot
                for _, group in hashes_by_label
                for row in islice(group, landmarks_per_language)
            ]
        )
    )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, spectra in _iter_spectra(batch["text"], max_ngram_length):
                sketches = [spectrum[:_LANDMARK_GRAMS] for spectrum in spectra]
                yield pa.record_batch(
                    {
                        "grams": pack_binary(
                            np.concatenate(sketches),
                            lengths_to_offsets(list(map(len, sketches))),
                        )
                    }
                )

    rows = landmark_texts.mapInArrow(build_sketches, "grams binary").collect()
    return [
        np.frombuffer(packed_ngrams, np.uint32)
        for packed_ngrams in sorted(bytes(row.grams) for row in rows)
    ]


def _compute_moments(
    sample: DataFrame, landmarks: tuple, num_languages: int, max_ngram_length: int
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the sample-landmark kernel matrix and Y holds the one-hot labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    num_landmarks = len(landmarks[-1])

    def compute_partial_moments(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot")
        targets = np.eye(num_languages)[table["label"].to_numpy()]
        moments = np.zeros((num_landmarks, num_landmarks + num_languages))
        for row_indices, spectra in _iter_spectra(table["text"], max_ngram_length):
            kernel = _compute_kernel(spectra, *broadcast_landmarks.value)
            moments += kernel.T @ np.hstack([kernel, targets[row_indices]])
        return pa.table({"moments": [moments.tobytes()]})

    def sum_moments(partials: pa.Table) -> pa.Table:
        moments, _ = unpack_binary(partials.sort_by("moments")["moments"], np.float64)
        return pa.table(
            {"moments": [moments.reshape(len(partials), -1).sum(axis=0).tobytes()]}
        )

    partitions = sample.withColumn("part", pmod("lot", _TRAINING_PARTITIONS)).groupBy(
        "part"
    )
    (total,) = (
        partitions.applyInArrow(compute_partial_moments, _MOMENTS_SCHEMA)
        .groupBy()
        .applyInArrow(sum_moments, _MOMENTS_SCHEMA)
        .collect()
    )
    return np.frombuffer(total.moments).reshape(num_landmarks, -1)
