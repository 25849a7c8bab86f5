"""Test the string-kernel language classifier against exact kernel ridge regression and on held-out texts."""

import numpy as np
import pytest

from cabrank.llm import queries
from cabrank.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_by_language,
    ngram_spectrum,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(doc_ids, num_words):
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


def grams(text, max_length=4):
    text = f" {text.lower()} "
    return {
        text[i : i + length]
        for length in range(1, max_length + 1)
        for i in range(len(text) - length + 1)
    }


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, generate_text(0, 20), "en"),
        (-1, None, "xx"),
        (-2, "123", "yy"),
        (-3, generate_text(0, 20, "fr"), None),
    ]
    rows = (
        make_labelled_rows(range(300), 30)
        + edge_case_rows
        + make_labelled_rows([0], 30) * 200
    )
    return fit_language_classifier(
        with_clashing_columns(make_documents_df(spark, rows)), landmarks=45, examples=60
    )


def test_spectrum_includes_all_ngrams_of_long_text():
    text = "ab" * (1 << 19) + generate_text(0, 50, "fr").upper() + "ba" * 1000 + "z"
    assert len(ngram_spectrum(text, 4)) == len(grams(text))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = make_labelled_rows(range(18), 6)
    test_rows = make_labelled_rows(range(100, 130), 2)
    classifier = fit_language_classifier(
        make_documents_df(spark, train_rows), ridge=0.1
    )

    def compute_kernel(rows):
        ngram_sets = [
            [grams(row[1]) for row in dataset] for dataset in (rows, train_rows)
        ]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    targets = np.array(
        [[row[2] == language for language in LANGUAGES] for row in train_rows], float
    )
    outputs = compute_kernel(test_rows) @ np.linalg.solve(
        compute_kernel(train_rows) + 0.1 * np.eye(len(train_rows)), targets
    )
    _, predicted, scores = zip(
        *collect_sorted_tuples(
            identify_languages(make_documents_df(spark, test_rows), classifier)
        ),
        strict=True,
    )
    assert list(predicted) == [LANGUAGES[i] for i in outputs.argmax(axis=1)]
    np.testing.assert_allclose(
        scores, outputs.max(axis=1) / outputs.clip(0).sum(axis=1), atol=1e-4
    )


def test_classifies_held_out_texts_without_truncation(spark, model):
    rows = [
        *make_labelled_rows(range(1000, 1150), 8),
        (2000, "ein " * 300_000 + generate_text(1, 300, "fr"), "fr"),
    ]
    predicted = [
        row[1]
        for row in collect_sorted_tuples(
            identify_languages(make_documents_df(spark, rows), model)
        )
    ]
    assert predicted == [row[2] for row in rows]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, " 12 ² _ !"), (3, " 12 ² _ !"), (None, "語")]
    with_letters, *without_letters = collect_sorted_tuples(
        identify_languages(with_clashing_columns(make_documents_df(spark, rows)), model)
    )
    assert without_letters == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (3, "und", 0.0),
    ]
    assert model.languages == tuple(LANGUAGES)
    assert with_letters[1] in LANGUAGES


def test_filter_preserves_matching_rows(spark, model):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*make_labelled_rows(range(900, 906), 30), (1, None), (2, "42")]
        )
    )
    assert collect_sorted_tuples(
        filter_by_language(docs, model)
    ) == collect_sorted_tuples(docs.filter("doc_id >= 900"))
    assert collect_sorted_tuples(
        filter_by_language(docs, model, ["fr"])
    ) == collect_sorted_tuples(docs.filter("lang = 'fr'"))


def test_min_score_exempts_only_short_texts_in_known_scripts(spark, model):
    mixed_text = " ".join(
        generate_text(n, 20, language) for n, language in enumerate(LANGUAGES)
    )
    docs = make_documents_df(
        spark,
        [
            (1, "E."),
            (2, "Be on."),
            (3, "Привет, как дела?"),
            (4, "語"),
            (5, mixed_text),
            (6, "42"),
        ],
    )
    assert [
        row[0]
        for row in collect_sorted_tuples(filter_by_language(docs, model, min_score=0.9))
    ] == [1, 2]
    assert filter_by_language(docs, model, min_score=0.9, brief_characters=0).isEmpty()


def test_empty_training_or_prediction_input(spark, model):
    empty_model = fit_language_classifier(make_documents_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_query_accuracy_on_held_out_documents(spark, small_dir):
    labelled_df = queries.read_table(spark, small_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, small_dir)
        .join(labelled_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
