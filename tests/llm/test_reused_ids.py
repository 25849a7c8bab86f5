"""Duplicate and null document IDs: each row's result is computed from its own text."""

import pytest

from cabrank.llm import queries
from cabrank.llm.decontamination import contamination_report, drop_contaminated
from cabrank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from cabrank.llm.substring_dedup import substring_dedup_report, deduplicate_substrings
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

FIRST = generate_text(1, 200)
SECOND = generate_text(2, 150)
THIRD = generate_text(3, 100)

NEAR_DUPLICATE_ROWS = [
    (1, FIRST),
    (1, SECOND),
    (2, make_near_duplicate(FIRST, 1, 0)),
    (3, make_near_duplicate(SECOND, 1, 0)),
    (3, THIRD),
    (3, THIRD),
]
DUPLICATE_ROWS = [(1, FIRST), (2, FIRST), (2, SECOND), (2, SECOND), (None, FIRST)]
CONTAMINATED_ROWS = [(1, f"a {THIRD}"), (1, f"z {FIRST}"), (2, SECOND), (None, THIRD)]


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, [(7, THIRD)], {"item_id": "bigint", "text": "string"})


def test_texts_sharing_an_id_are_clustered_independently(spark):
    actual = collect_sorted_tuples(
        cluster_near_duplicates(make_documents_df(spark, NEAR_DUPLICATE_ROWS))
    )
    assert actual == [
        (1, 146, 1, 1),
        (1, 196, 1, 1),
        (2, 196, 1, 1),
        (3, 96, 3, 1),
        (3, 96, 3, 1),
        (3, 146, 1, 1),
    ]


def test_keeps_text_sharing_an_id_with_a_near_duplicate(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, NEAR_DUPLICATE_ROWS))
    )
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted(
        [(1, FIRST), (1, SECOND), (3, THIRD)]
    )


def test_removes_duplicate_substrings_only_from_the_text_containing_them(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, DUPLICATE_ROWS))
    expected = [(None, FIRST), (1, FIRST), (2, ""), (2, SECOND), (2, SECOND)]
    assert (
        collect_sorted_tuples(
            substring_dedup_report(docs_df).selectExpr("doc_id", "string(kept)")
        )
        == expected
    )
    assert (
        collect_sorted_tuples(deduplicate_substrings(docs_df).select("doc_id", "text"))
        == expected
    )


def test_contamination_is_reported_per_text(spark, benchmark):
    report_df = contamination_report(
        make_documents_df(spark, CONTAMINATED_ROWS), benchmark
    )
    assert collect_sorted_tuples(report_df.select("doc_id", "item_ids")) == [
        (None, []),
        (1, []),
        (1, [7]),
        (2, []),
    ]


def test_keeps_clean_text_sharing_an_id_with_contaminated_text(spark, benchmark):
    clean_df = drop_contaminated(
        with_clashing_columns(make_documents_df(spark, CONTAMINATED_ROWS)), benchmark
    )
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        CONTAMINATED_ROWS[3],
        *CONTAMINATED_ROWS[1:3],
    ]


def test_language_model_score_is_computed_per_text(spark, tmp_path):
    rows = [
        (1, FIRST),
        (2, SECOND),
        (3, FIRST),
        (3, SECOND),
        (3, SECOND),
        (None, FIRST),
        (None, SECOND),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scored_rows = collect_sorted_tuples(
        queries.language_model_scores(spark, str(tmp_path)).select(
            "doc_id", "n_tokens", "score"
        )
    )
    score_by_length = {
        n_tokens: score for doc_id, n_tokens, score in scored_rows if doc_id in (1, 2)
    }
    assert [row[:2] for row in scored_rows] == [
        (None, 151),
        (None, 201),
        (1, 201),
        (2, 151),
        (3, 151),
        (3, 151),
        (3, 201),
    ]
    assert [score for _, _, score in scored_rows] == [
        score_by_length[n_tokens] for _, n_tokens, _ in scored_rows
    ]
