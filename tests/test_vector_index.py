import numpy as np
import pytest

from cabrank.operators.clustering import UnitVectorCache
from cabrank.operators.matrices import normalize_rows
from cabrank.operators.search import find_nearest_neighbours
from cabrank.operators.shards import Shards
from cabrank.operators.vector_index import EXHAUSTIVE, MAX_CELLS, VectorIndex
from cabrank.operators.zone_search import get_searchable_items, to_search_items
from cabrank.operators.zones import with_fallback_vectors
from cabrank.plans import indexing, search_sql, zones_sql
from cabrank.plans.shared_sql import is_valid_vector
from cabrank.session import INDEX_PARTITION_ROWS, VECTOR_BLOCK_ROWS
from cabrank.sources.files import materialize
from cabrank.sources.inputs import create_local_df, read_input
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    write_input,
)

ITEM_SCHEMA = {"item_id": "bigint", "label": "string", "vector": "array<float>"}
ZONES_AS_SEARCHES = f"(SELECT zone_id AS search_id, embedding AS query_vector FROM {search_sql.VALID_ZONES})"


@pytest.fixture(scope="module")
def index_dir(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    with settings(spark, {INDEX_PARTITION_ROWS.key: 100}):
        indexing.zone_index(spark, small_dir, path)
    return path


def assert_valid_results_and_recall(result, data_dir, all_pairs_sql):
    """Assert that every row is a qualifying pair with the correct distance and rank, and that recall is at least 90%."""
    pairs = run_duckdb_query(
        data_dir, f"SELECT search_id, zone_id, rank, distance FROM {all_pairs_sql}"
    ).to_pandas()
    result = (
        result.toDF(*pairs.columns)
        .toPandas()
        .sort_values(["search_id", "distance", "zone_id"])
    )
    assert len(result.merge(pairs, on=["search_id", "zone_id", "distance"])) == len(
        result
    )
    assert not result.duplicated(["search_id", "zone_id"]).any()
    assert (
        result["rank"] == result.groupby("search_id").cumcount() + 1
    ).all() and result["rank"].max() <= 5
    exact = pairs[pairs["rank"] <= 5]
    max_exact_distance = result["search_id"].map(
        exact.groupby("search_id")["distance"].max()
    )
    assert (result["distance"] <= max_exact_distance).sum() >= 0.9 * len(exact)


def test_cells_group_nearby_vectors(spark, small_dir, index_dir):
    zones = (
        get_searchable_items(read_input(spark, small_dir, "zones"))
        .selectExpr("item_id AS zone_id", "vector")
        .distinct()
    )
    entries = (
        indexing.ann_index_build(spark, small_dir, index_dir)
        .join(zones, "zone_id", "full")
        .toPandas()
    )
    vectors, (cells, assignments) = normalize_rows(
        np.stack(entries["vector"])
    ), np.unique(entries["cell"], return_inverse=True)
    distances = (
        1
        - vectors
        @ normalize_rows(
            [vectors[entries["cell"] == cell].sum(axis=0) for cell in cells]
        ).T
    )

    assert entries["zone_id"].is_unique
    assert entries["centre_distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments], abs=1e-6
    )
    assert np.mean(distances.argmin(axis=1) == assignments) > 0.9
    assert np.bincount(assignments).max() < len(assignments) / 4


def test_search_within_a_radius(spark, small_dir, index_dir):
    result = indexing.ann_search(spark, small_dir, index_dir)
    assert_valid_results_and_recall(
        result, small_dir, search_sql.rank_zones(condition=search_sql.IN_RADIUS)
    )


def test_search_within_a_borough(spark, small_dir, index_dir):
    result = indexing.ann_hybrid_search(spark, small_dir, index_dir)
    assert_valid_results_and_recall(
        result, small_dir, search_sql.rank_zones(condition=search_sql.IN_BOROUGH)
    )


def test_exhaustive_search_is_exact(spark, small_dir, index_dir):
    result = indexing.ann_hybrid_search(spark, small_dir, index_dir, effort=EXHAUSTIVE)
    assert_same_rows(
        result,
        run_duckdb_query(small_dir, search_sql.HYBRID_SEARCH).drop_columns("borough"),
    )


def test_higher_effort_increases_recall_and_scanned_fraction(
    spark, small_dir, index_dir
):
    low, default, full = indexing.ann_recall(spark, small_dir, index_dir).collect()
    assert low.exact_rows == full.exact_rows == 5 * full.searches
    assert low.recall < 0.9 <= default.recall <= full.recall == 1
    assert (
        low.scanned_share < 0.1
        and low.scanned_share < default.scanned_share < full.scanned_share == 1
    )


def test_search_prunes_partitions_to_probed_cells(spark, index_dir):
    index = VectorIndex.open(spark, index_dir)
    query = create_local_df(
        spark, [(1, index.centres[0])], {"query_id": "int", "vector": "array<float>"}
    )
    filters = [
        line
        for line in get_physical_plan(index.search(query, effort=0.0)).splitlines()
        if "Filters" in line
    ]
    assert "cell_range" in filters[0] and "cell" in filters[1]


def test_neighbours_of_every_zone(spark, small_dir, index_dir):
    result = indexing.zone_neighbours(spark, small_dir, index_dir)
    assert_valid_results_and_recall(
        result,
        small_dir,
        search_sql.rank_zones(ZONES_AS_SEARCHES, "search_id <> zone_id"),
    )


def test_tiled_neighbour_search_handles_many_duplicate_vectors(
    spark, odd_dir, tmp_path, request
):
    index = indexing.zone_index(spark, odd_dir, str(tmp_path))
    assert (len(index), index.info.skipped_items, index.info.dimensions) == (53, 7, 384)
    request.getfixturevalue("as_if_large")
    result = indexing.zone_neighbours(spark, odd_dir, index.path)
    assert_valid_results_and_recall(
        result,
        odd_dir,
        search_sql.rank_zones(ZONES_AS_SEARCHES, "search_id <> zone_id"),
    )


def test_neighbours_do_not_depend_on_the_block_size(spark, small_dir, tmp_path):
    index = VectorIndex.build(
        to_search_items(read_input(spark, small_dir, "zones")),
        str(tmp_path),
        max_cells=3,
    )
    with settings(spark, {VECTOR_BLOCK_ROWS.key: 120}):
        result = index.neighbours()
    assert_same_rows(result, index.neighbours())
    assert_valid_results_and_recall(
        result,
        small_dir,
        search_sql.rank_zones(ZONES_AS_SEARCHES, "search_id <> zone_id"),
    )


def test_scanned_fraction_decreases_as_clustered_dataset_grows(spark, tmp_path):
    scanned_fractions = []
    for count in (3000, 24_000):
        zones = spark.range(count).selectExpr(
            "id AS zone_id", "string(id % 6) AS borough", "'' AS zone_type"
        )
        items = materialize(to_search_items(with_fallback_vectors(zones)))
        index = VectorIndex.build(items, str(tmp_path / str(count)), dimensions=64)
        queries = items.where("item_id < 100").selectExpr(
            "item_id AS query_id", "vector"
        )
        result = index.search(queries, 6, count_matches=True).toPandas()
        exact = find_nearest_neighbours(queries, items, 6).toPandas()
        assert (
            len(result.merge(exact[exact["rank"] > 1], on=["query_id", "item_id"]))
            >= 0.9 * 500
        )
        scanned_fractions.append(result["matches"].mean() / count)
    assert scanned_fractions[1] < 0.9 * scanned_fractions[0] < 0.2


def test_cell_sums_are_aggregated_across_partitions_before_collect(spark):
    """Collecting a dense matrix from each partition would total 3 GB, three times the driver's result size limit."""

    def make_partial_sums(first_id):
        cells = np.arange(first_id % 16, MAX_CELLS, 16)
        return cells, np.ones((len(cells), 384))

    with Shards(
        spark.range(0, 64, 1, 64), lambda batch: batch["id"][0].as_py()
    ) as shards:
        assert (shards.sum_rows(make_partial_sums, (MAX_CELLS, 384)) == 4).all()


def test_centroids_are_fitted_on_all_vectors(spark):
    vectors = np.random.default_rng(0).normal(1, 1, (5000, 3)).astype(np.float32)
    items = create_local_df(
        spark, [(0, None, vector) for vector in vectors.tolist()], ITEM_SCHEMA
    )
    with UnitVectorCache(items, seed=1) as cache:
        centroid = cache.fit(cache.draw(1))
    assert centroid == pytest.approx(
        normalize_rows([normalize_rows(vectors).sum(axis=0)]), abs=1e-6
    )


def test_small_update_does_not_rewrite_index_files(spark, tmp_path):
    rows = [
        (n, None, vector)
        for n, vector in enumerate(
            np.random.default_rng(0).normal(size=(50, 4)).tolist()
        )
    ]
    index = VectorIndex.build(
        create_local_df(spark, rows, ITEM_SCHEMA), str(tmp_path), dimensions=4
    )
    index.update(
        create_local_df(
            spark,
            [(1, None, rows[0][2]), (0, None, None), (99, None, rows[0][2])],
            ITEM_SCHEMA,
        )
    )
    query = create_local_df(
        spark, [(7, rows[0][2])], {"query_id": "int", "vector": "array<float>"}
    )
    assert collect_sorted_tuples(
        index.search(query).where("distance = 0").select("item_id")
    ) == [(1,), (99,)]
    assert (len(index), index.table.version()) == (50, 1)


def test_stale_index_is_refreshed_when_zones_change(spark, tmp_path):
    for ids in ([1, 2], [2, 3, 4]):
        write_input(
            tmp_path,
            "zones",
            [{"zone_id": n, "embedding": [n] + [1] * 383} for n in ids],
        )
        indexed = indexing.ann_index_build(
            spark, str(tmp_path), str(tmp_path / "index")
        )
        assert [row[0] for row in collect_sorted_tuples(indexed)] == ids


def test_index_update_keeps_only_current_vectors_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    current_zones_sql = f"(SELECT * FROM ({zones_sql.CURRENT_ZONE_VECTORS}) WHERE {is_valid_vector('embedding')})"
    result = indexing.ann_index_update(spark, odd_dir, str(tmp_path))
    assert_valid_results_and_recall(
        result, odd_dir, search_sql.rank_zones(zones=current_zones_sql)
    )

    first_run_entries = VectorIndex.open(spark, str(tmp_path)).entries()
    indexing.ann_index_update(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        VectorIndex.open(spark, str(tmp_path)).entries(), first_run_entries
    )


def test_cells_ignore_row_order_and_duplicate_neighbours_rank_by_id(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(300, 4)).tolist()
        + [[1.0, 2.0, 3.0, 4.0]] * 900
    )
    rows = [(item_id, None, vector) for item_id, vector in enumerate(vectors)]
    index = VectorIndex.build(
        create_local_df(spark, rows, ITEM_SCHEMA), str(tmp_path / "a"), dimensions=4
    )
    reordered_index = VectorIndex.build(
        create_local_df(spark, rows[::-1], ITEM_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        dimensions=4,
    )
    assert_same_rows(index.entries(), reordered_index.entries())

    nearest_two = (
        index.neighbours(k=2)
        .where("query_id IN (300, 1199)")
        .select("query_id", "item_id", "distance")
    )
    assert collect_sorted_tuples(nearest_two) == [
        (300, 301, 0),
        (300, 302, 0),
        (1199, 300, 0),
        (1199, 301, 0),
    ]


def test_index_can_start_empty(spark, tmp_path):
    index = VectorIndex.build(
        create_local_df(spark, [(1, None, [0.0, 0.0])], ITEM_SCHEMA),
        str(tmp_path),
        dimensions=2,
    )
    query = create_local_df(
        spark, [(1, [1.0, 1.0])], {"query_id": "int", "vector": "array<float>"}
    )
    assert index.search(query).collect() == index.describe().collect() == []
    index.update(create_local_df(spark, [(1, None, [2.0, 2.0])], ITEM_SCHEMA))
    assert collect_sorted_tuples(index.search(query)) == [(1, 1, 1, 0)]
    with pytest.raises(FileExistsError):
        VectorIndex.build(create_local_df(spark, [], ITEM_SCHEMA), index.path)
