import numpy as np

from cabrank.operators.matrices import normalize_rows
from cabrank.operators.pair_distance import with_pair_distance
from cabrank.session import VECTOR_BLOCK_ROWS, VECTOR_LOOKUP_ROWS
from cabrank.sources.inputs import create_local_df
from tests.support import measured, settings

VECTORS = np.random.default_rng(0).normal(size=(300, 384)).astype(np.float32)
PAIRS = [
    *np.random.default_rng(1).integers(0, 300, (4000, 2)).tolist(),
    (7, 7),
    (7, 999),
    (None, 7),
]


def assert_pair_distances(spark):
    """Check cosine distances against NumPy, using duplicated items and mismatched join key types (int and bigint)."""
    items_df = create_local_df(
        spark,
        [*enumerate(VECTORS.tolist())] * 2,
        {"item_id": "bigint", "vector": "array<float>"},
    )
    pairs_df = create_local_df(spark, PAIRS, {"a": "int", "b": "int"})
    with settings(spark, {VECTOR_BLOCK_ROWS.key: 100, VECTOR_LOOKUP_ROWS.key: 150}):
        actual = with_pair_distance(pairs_df, items_df, "a", "b").collect()
    expected = dict(
        np.ndenumerate(
            np.abs(1 - normalize_rows(VECTORS) @ normalize_rows(VECTORS).T).round(4)
        )
    )
    assert len(actual) == len(PAIRS)
    assert set(map(tuple, actual)) == {(a, b, expected.get((a, b))) for a, b in PAIRS}


def test_vectors_are_not_shuffled_per_pair(spark):
    with measured(spark) as task_metrics:
        assert_pair_distances(spark)
    assert task_metrics.wrote < 6 * VECTORS.nbytes


def test_computes_distances_when_executors_cannot_open_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(
        "cabrank.sources.files.Folder.location", lambda _: "viewfs://cluster/scratch"
    )
    assert_pair_distances(spark)
