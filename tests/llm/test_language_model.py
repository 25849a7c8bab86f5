"""Test the Bloom filter language model against a reference model that uses exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cabrank.llm import queries
from cabrank.llm.bloom import LogFrequencyFilter
from cabrank.llm.language_model import fit_language_model, unigram_baseline
from tests.llm.corpora import (
    ascii_words,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

END_TOKEN = b" "
ROWS = [(n, generate_text(n % 70, 3 + n % 40)) for n in range(100)]
ROWS += [
    (100, None),
    (101, ""),
    (102, " \n"),
    (103, "TH Er É"),
    (103, "TH Er É"),
    (104, generate_text(1, 60_000)),
    (105, "x"),
]


def tokens(text):
    return [*ascii_words(text), END_TOKEN]


def exact_baseline(rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ), total, pytest.approx(score, rel=1e-10)


def exact_scores(train_rows, rows, order, weight):
    def extract_ngrams(text):
        padded = [END_TOKEN] * order + tokens(text)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)]
            for end in range(order + 1, len(padded) + 1)
        ]

    exact_counts = Counter(
        ngram
        for _, text in train_rows
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    quantized_counts = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in exact_counts.items()
        }
    )
    unigram_counts = [count for ngram, count in exact_counts.items() if len(ngram) == 1]
    denominator = sum(unigram_counts) + len(unigram_counts) + 1
    for _, text in rows:
        score = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (quantized_counts[unigram] + 1) / denominator
            for ngram in higher_order_ngrams:
                if context_count := quantized_counts[
                    (END_TOKEN,) if ngram[-2] == END_TOKEN else ngram[:-1]
                ]:
                    probability = (
                        weight * quantized_counts[ngram] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield score


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyFilter()
    keys = rng.choice(2**32, 40_000, replace=False).astype(np.uint32)
    counts = rng.zipf(1.8, 20_000)
    segment = bloom.segment(keys[:20_000], counts)
    levels = bloom.probe(
        segment,
        np.array([0, len(segment)]),
        np.zeros(len(keys), int),
        keys,
        top_level=60,
    )
    errors = levels - np.append(bloom.levels(counts), np.zeros(20_000, int))
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.02
    assert np.mean(errors > 1) < 0.001


@pytest.mark.parametrize("order", [1, 3])
def test_oversized_filter_matches_scores_from_exact_quantized_counts(spark, order):
    train_rows = ROWS[50:-1]
    model = fit_language_model(
        make_documents_df(spark, train_rows),
        order,
        LogFrequencyFilter(bits_per_entry=3000),
    )
    scores = [
        row[2]
        for row in collect_sorted_tuples(
            model.score(
                with_clashing_columns(make_documents_df(spark, ROWS)), weight=0.4
            )
        )
    ]
    np.testing.assert_allclose(
        scores, list(exact_scores(train_rows, ROWS, order, 0.4)), rtol=1e-5
    )


def test_scores_match_with_and_without_broadcast(spark):
    docs = make_documents_df(spark, [*ROWS, (None, "no id")])
    model = fit_language_model(docs.filter("doc_id < 3"))
    assert collect_sorted_tuples(
        model.score(docs, broadcast_bytes=0)
    ) == collect_sorted_tuples(model.score(docs))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def random_walk(seed):
        rng = random.Random(seed)
        return [
            f"w{state % 50}"
            for state in np.cumsum([rng.choice([1, 2, 7]) for _ in range(60)])
        ]

    model = fit_language_model(
        make_documents_df(spark, [(n, " ".join(random_walk(n))) for n in range(200)])
    )
    rows = [
        (1, " ".join(random_walk(-999))),
        (2, " ".join(random.Random(0).sample(random_walk(-999), 60))),
        (3, generate_text(0, 60)),
    ]
    held_out_score, shuffled_score, oov_score = (
        row[2]
        for row in collect_sorted_tuples(model.score(make_documents_df(spark, rows)))
    )
    assert 0 > held_out_score > shuffled_score > oov_score


def test_unigram_baseline_matches_reference(spark):
    baseline_df = unigram_baseline(
        with_clashing_columns(make_documents_df(spark, ROWS)), col("doc_id") % 3 > 0
    )
    assert collect_sorted_tuples(baseline_df) == list(
        exact_baseline(ROWS, lambda doc_id: doc_id % 3)
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_language_model(empty_df)
    assert collect_sorted_tuples(
        model.score(make_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0.0)]
    assert (
        model.score(empty_df).count()
        == unigram_baseline(empty_df, lit(True)).count()
        == 0
    )


def test_query_matches_reference_baseline(spark, tiny_dir):
    rows = (
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.language_model_scores(spark, tiny_dir)
    expected = exact_baseline(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2)
    assert collect_sorted_tuples(
        result_df.filter("score < 0").drop("held_out", "score")
    ) == list(expected)
