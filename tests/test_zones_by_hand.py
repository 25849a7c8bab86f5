"""Test zone and search jobs on small synthetic datasets against hand-computed expected rows."""

import pytest

from cabrank.plans import search, zone_pipeline, zones
from tests.made_up import timestamp_at, make_vector
from tests.support import collect_sorted_tuples

# Zones 1-6 have cosine distances of 0, 0.2, 0.2, 0.5, 1 and 1 from the first axis. Zone 0 has a placeholder vector.
SAMPLE_ZONES = [
    {
        "zone_id": zone_id,
        "zone_name": name,
        "borough": borough,
        "embedding": make_vector(*leading_values),
    }
    for zone_id, name, borough, leading_values in [
        (0, "QVX Gate", "Velmora", []),
        (1, "QVX Field", None, [2.0]),
        (2, "Mill", "Velmora", [4.0, 3.0]),
        (3, "Mill", "velmora", [8.0, -6.0]),
        (4, "Quay", "Velmora", [1.0] * 4),
        (5, "100%", "Velmora", [0.0, 1.0]),
        (6, "Heath", None, [0.0, 0.0, 1.0]),
    ]
]


def make_embedding_delivery(delivery_id, offset_seconds, zone_id, embedding):
    return {
        "delivery_id": delivery_id,
        "encoded_at": timestamp_at(offset_seconds),
        "zone_id": zone_id,
        "embedding": embedding,
    }


def make_zone_entry(entry_id, offset_seconds, zone_id, name):
    return {
        "entry_id": entry_id,
        "listed_at": timestamp_at(offset_seconds),
        "zone_id": zone_id,
        "zone_name": name,
    }


def test_search_breaks_ties_by_lowest_id_and_filters_before_ranking(spark, data):
    searches = [
        {"search_id": 1, "query_vector": make_vector(9.0), "borough": "Velmora"},
        {"search_id": 2},
    ]
    input_dir = data(zones=SAMPLE_ZONES + SAMPLE_ZONES[:3], zone_searches=searches)
    expected_neighbors = [
        (1, 1, 1, 0.0),
        (1, 2, 2, 0.2),
        (1, 3, 3, 0.2),
        (1, 4, 4, 0.5),
        (1, 5, 5, 1.0),
    ]
    assert (
        collect_sorted_tuples(search.knn_exact(spark, input_dir)) == expected_neighbors
    )
    assert collect_sorted_tuples(search.hybrid_search(spark, input_dir)) == [
        (1, 2, 1, 0.2, "Velmora"),
        (1, 4, 2, 0.5, "Velmora"),
    ]
    zone_ids_by_mode = {
        "hybrid": [2, 4],
        "nearest": [1, 2, 3, 4, 5],
        "radius": [1, 2, 3],
    }
    expected_ranks = [
        (mode, rank, zone_id)
        for mode, ids in zone_ids_by_mode.items()
        for rank, zone_id in enumerate(ids, 1)
    ]
    assert [
        row[:3]
        for row in collect_sorted_tuples(search.similar_zone_report(spark, input_dir))
    ] == expected_ranks


def test_search_by_example_matches_phrase_literally(spark, data):
    searches = [
        {"search_id": search_id, "phrase": phrase}
        for search_id, phrase in enumerate(["%", "M_ll", "mill", ".*", "", None])
    ]
    results_df = search.search_by_example(
        spark, data(zones=SAMPLE_ZONES, zone_searches=searches)
    )
    assert collect_sorted_tuples(results_df) == [
        (0, 5, *hit)
        for hit in [(1, 4, 1.0), (2, 2, 0.4), (4, 3, 0.5), (5, 1, 0.0), (6, 5, 1.0)]
    ]


def test_zone_load_takes_all_columns_from_latest_entry(spark, data):
    feed = [
        make_zone_entry(1, 5, 7, "Early"),
        make_zone_entry(2, 5, 7, None),
        make_zone_entry(3, 4, 7, "Stale"),
        make_zone_entry(4, 9, None, "Nowhere"),
    ]
    assert collect_sorted_tuples(zones.zone_load(spark, data(zone_feed=feed))) == [
        (7, None, None, None, None, None, 384, 0)
    ]


def test_audit_reports_first_failed_check_and_only_finite_vectors_are_normalized(
    spark, data
):
    vectors = [
        None,
        [],
        [float("nan")],
        [3.0, -4.0],
        make_vector(None),
        make_vector(),
        make_vector(1.02),
        make_vector(1.005),
    ]
    input_dir = data(
        zones=[
            {"zone_id": zone_id, "embedding": vector}
            for zone_id, vector in enumerate(vectors)
        ]
        * 2
    )
    expected_counts = {
        "missing": 1,
        "not_finite": 1,
        "not_unit": 1,
        "ok": 1,
        "placeholder": 1,
        "wrong_size": 3,
    }
    assert collect_sorted_tuples(zones.vector_audit(spark, input_dir)) == [
        (None, *status_count) for status_count in expected_counts.items()
    ]
    normalized_rows = collect_sorted_tuples(zones.vector_normalize(spark, input_dir))
    assert len(normalized_rows) == 2 + 3 * 384
    nonzero_values = {
        (zone_id, position): value
        for zone_id, position, value in normalized_rows
        if value
    }
    assert nonzero_values == pytest.approx(
        {(3, 0): 0.6, (3, 1): -0.8, (6, 0): 1.0, (7, 0): 1.0}
    )


def test_vector_merge_and_index_sync_use_latest_valid_delivery(spark, data):
    deliveries = [
        make_embedding_delivery(1, 2, 1, make_vector(3.0, 4.0)),
        make_embedding_delivery(2, 1, 1, make_vector(1.0)),
        make_embedding_delivery(3, 3, 1, make_vector()),
    ]
    deliveries += [make_embedding_delivery(4, 0, 9, make_vector(1.0))]
    input_dir = data(
        zones=SAMPLE_ZONES[:3],
        vector_feed=deliveries,
        zone_feed=[
            make_zone_entry(1, 0, 2, "Renamed"),
            make_zone_entry(2, 0, 9, "New"),
        ],
    )
    assert collect_sorted_tuples(zones.zone_vector_merge(spark, input_dir)) == [
        (0, None, None),
        (1, 1, 5.0),
        (2, None, 5.0),
    ]
    assert collect_sorted_tuples(zone_pipeline.zone_index_sync(spark, input_dir)) == [
        (0, 0, 0, 0, None, None),
        (1, 1, 1, 1, 1, pytest.approx(0.6)),
        (2, 1, 0, 0, None, None),
        (9, 0, 0, 1, 4, None),
    ]
