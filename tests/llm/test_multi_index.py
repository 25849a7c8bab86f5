"""Test the inverted multi-index against brute-force search."""

import math

import numpy as np
import pytest

from cabrank.llm import queries
from cabrank.llm.multi_index import build_multi_index, cells_by_distance
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<float>"}
    )


def brute_force(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(order[:k], 1)
        )


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        (score, ground_truth[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in ground_truth
    ]
    np.testing.assert_allclose(*zip(*hits, strict=True), rtol=1e-12)
    return len(hits) / len(ground_truth)


def test_cells_by_distance_yields_each_cell_once_in_ascending_order():
    first_distances, second_distances = (
        np.random.default_rng(0).integers(-5, 5, (2, 9)).astype(float)
    )
    cells = list(cells_by_distance(first_distances, second_distances[:7]))
    assert sorted(cells) == list(range(63))
    assert (
        np.diff(np.add.outer(first_distances, second_distances[:7]).ravel()[cells]) >= 0
    ).all()


def test_exhaustive_search_is_exact_with_ties_and_skewed_cell(spark):
    vectors = np.random.default_rng(0).integers(1, 5, (300, 5)) * [1, -1, 1, -1, 1]
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(float).tolist()))
    index = build_multi_index(df := make_embeddings_df(spark, rows))
    result_df = index.search(
        df.filter("vec_id % 20 = 0"), 10, visits=index.size, slab_rows=32
    )
    assert collect_sorted_tuples(result_df) == list(
        brute_force(rows, range(0, 300, 20), 10)
    )


def test_tuned_search_meets_recall_target_with_few_visits_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=4000)] + 0.3 * rng.normal(size=(4000, 16))
    vectors *= rng.uniform(0.5, 2, (4000, 1))
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)
    index = build_multi_index(df, sample_rows=1000)
    query_df = df.filter("vec_id % 20 = 0")
    visits = index.visits_for_recall(query_df, 10, trials=60)
    assert visits < 0.3 * len(rows)
    assert (
        recall(
            collect_sorted_tuples(index.search(query_df, 10, visits, 500)),
            brute_force(rows, range(0, 4000, 20), 10),
        )
        >= 0.9
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0, -4.0]),
    ]
    df = with_clashing_columns(make_embeddings_df(spark, rows))
    index = build_multi_index(df)
    assert collect_sorted_tuples(
        index.search(df, 20, index.visits_for_recall(df, 20))
    ) == [(1, 1, 2, -5.0), (2, 1, 1, -5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    index = build_multi_index(df := make_embeddings_df(spark, rows))
    assert index.search(df, 20, index.visits_for_recall(df, 20)).count() == 0


def test_query_recall(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    expected = list(
        brute_force(rows, [row.vec_id for row in rows if row.vec_id % 20 == 0], 20)
    )
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, small_dir))
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9
