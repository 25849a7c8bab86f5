"""Tests on small synthetic inputs, with expected results computed by hand independently of any SQL."""

from datetime import date, datetime

import pytest

from cabrank.plans import (
    evaluation,
    feature_store,
    features,
    loading,
    reports,
    search,
    workflow,
    zones,
)
from cabrank.sources.warehouse import Warehouse
from cabrank.sources.window_store import WindowStore
from tests.made_up import SATURDAY, STUMP, make_prediction, make_trip, make_vector
from tests.support import crash_before_publishing, collect_sorted_tuples


def get_partition_months(files):
    return {int(file.split("/")[-2].removeprefix("pickup_month=")) for file in files}


def test_window_has_inclusive_bounds_and_excludes_zero_fare_trips(spark, data):
    window_end = SATURDAY.replace(hour=3)
    rows = [
        make_trip(SATURDAY, 1, 10, 2),
        make_trip(SATURDAY.replace(hour=1), 9, 0, 99),
        make_trip(window_end, 2, 10, 5),
    ]
    rows += [
        make_trip(window_end.replace(second=1), 3, 10, None),
        make_trip(datetime(2014, 12, 31, 23, 59, 59)),
    ]
    assert collect_sorted_tuples(
        features.feature_table(spark, data(trips=rows)).drop("passenger_count")
    ) == [
        (SATURDAY, 0, 6, 1, 1.0, 10.0, 2.0, 0.0, 0),
        (window_end, 3, 6, 1, 2.0, 10.0, 3.5, 1.0, 1),
        (window_end.replace(second=1), 3, 6, 1, 3.0, 10.0, 5.0, 2.0, 0),
    ]


def test_calibration_join_fans_out_duplicates_and_buckets_round_half_even(spark, data):
    high_tip_trip = make_trip(SATURDAY, tip=3.0)
    null_tip_trip = make_trip(SATURDAY, tip=None)
    log = [
        make_prediction(high_tip_trip, 0.25),
        make_prediction(high_tip_trip, 0.2),
        make_prediction(high_tip_trip, 0.35),
        make_prediction(make_trip(SATURDAY, 7), 0.9),
    ]
    report = evaluation.calibration(
        spark,
        data(trips=[high_tip_trip, high_tip_trip, null_tip_trip], prediction_log=log),
    )
    assert collect_sorted_tuples(report) == [(0.2, 6, 0.667), (0.4, 3, 0.667)]


def test_merge_skips_redelivered_trips(spark, data):
    feed = [
        make_trip(SATURDAY.replace(microsecond=9), batch_no=1),
        make_trip(SATURDAY, tip=None, batch_no=1),
    ]
    feed += [
        make_trip(SATURDAY, tip=None, batch_no=2),
        make_trip(datetime(2015, 2, 1), batch_no=2),
        make_trip(None, batch_no=2),
    ]
    merged = loading.trip_merge_new(
        spark, data(trips=[make_trip(SATURDAY)] * 2, trip_feed=feed)
    )
    assert collect_sorted_tuples(merged) == [(201501, 2, 1, 3), (201502, 0, 1, 1)]


def test_radius_search_excludes_boundary_and_deduplicates_zones(spark, data):
    vectors = [
        (1, make_vector(2.0)),
        (1, make_vector(2.0)),
        (2, make_vector(4.0, 3.0)),
        (3, make_vector(*[1.0] * 4)),
        (4, make_vector()),
    ]
    tables = {"zones": [{"zone_id": n, "embedding": vector} for n, vector in vectors]}
    tables["zone_searches"] = [{"search_id": 7, "query_vector": make_vector(1.0)}]
    assert collect_sorted_tuples(search.radius_search(spark, data(**tables))) == [
        (7, 1, 1, 0.0, 2),
        (7, 2, 2, 0.2, 2),
    ]


@pytest.mark.parametrize(
    "stored",
    [[], [{"zone_id": 1, "embedding": make_vector()}]],
    ids=["no zones", "placeholders"],
)
def test_search_returns_stats_row_when_no_zone_is_embedded(spark, data, stored):
    searches = [
        {"search_id": 1, "query_vector": make_vector(1.0)},
        {"search_id": 2, "query_vector": make_vector()},
    ]
    data_dir = data(
        zones=stored,
        zone_searches=searches,
        trips=[make_trip(SATURDAY, pickup_zone_id=1, dropoff_zone_id=1)],
    )
    assert collect_sorted_tuples(search.similar_zone_trip_stats(spark, data_dir)) == [
        (1, 0, 0, None, None)
    ]
    assert collect_sorted_tuples(search.route_similarity(spark, data_dir)) == [
        (1, 1, 1, 0.0, None)
    ]


def test_upsert_keeps_latest_entry_and_resets_embedding_only_on_text_change(
    spark, data
):
    existing_zones = [
        {"zone_id": n, "zone_name": "Old", "embedding": make_vector(1.0)}
        for n in (1, 2)
    ]
    entries = [
        (1, 2, 1, "Old", 5.0),
        (2, 1, 1, "Late", 6.0),
        (3, 1, 2, "old", None),
        (4, 1, 3, "New", None),
    ]
    fields = ("entry_id", "listed_at", "zone_id", "zone_name", "centre_lon")
    feed = [
        dict(zip(fields, entry)) | {"listed_at": datetime(2015, 1, entry[1])}
        for entry in entries
    ]
    merged = zones.zone_upsert(spark, data(zones=existing_zones, zone_feed=feed))
    result = merged.select(
        "zone_id", "outcome", "zone_name", "centre_lon", "needs_embedding"
    )
    assert collect_sorted_tuples(result) == [
        (1, "kept", "Old", 5.0, 0),
        (2, "changed", "old", None, 1),
        (3, "inserted", "New", None, 1),
    ]


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(
    spark, data, tmp_path
):
    late_pickup = datetime(2015, 1, 31, 23)
    existing_pickup = datetime(2015, 2, 1, 2)
    history = [
        make_trip(existing_pickup, tip=1.0),
        make_trip(existing_pickup.replace(second=1)),
        make_trip(datetime(2041, 3, 1)),
    ]
    data_dir = data(
        trips=history,
        trip_feed=[
            make_trip(late_pickup, tip=4.0, batch_no=1),
            make_trip(datetime(2015, 7, 1), 9, batch_no=2),
        ],
    )
    backfilled = feature_store.late_trip_backfill(spark, data_dir, f"{tmp_path}/store")
    assert collect_sorted_tuples(backfilled) == [
        (late_pickup, 1, 1, 1, 4.0),
        (existing_pickup, 0, 2, 1, 2.5),
        (datetime(2015, 7, 1), 1, 1, 1, 1.0),
    ]
    assert len(list(tmp_path.glob("store/**/pickup_month=204103"))) == 1

    table = WindowStore(spark, f"{tmp_path}/store", lags=False).table
    files = table.read().inputFiles()
    assert feature_store.late_trip_backfill(spark, data_dir, table.path).isEmpty()
    assert sorted(table.read().inputFiles()) == sorted(files)


def test_daily_report_ends_at_start_of_march_inclusive(spark, data):
    march_start = datetime(2015, 3, 1)
    rows = [
        make_trip(SATURDAY, tip=3.0),
        make_trip(SATURDAY, tip=None),
        make_trip(SATURDAY, fare=0.0),
        make_trip(march_start.replace(second=1)),
    ]
    log = [
        make_prediction(make_trip(march_start), 0.5),
        make_prediction(make_trip(march_start), 1.0),
    ]
    report = reports.warehouse_sql_report(spark, data(trips=rows, prediction_log=log))
    assert collect_sorted_tuples(report) == [
        (date(2015, 1, 3), 3, 2, 0.5, 0, None, 0),
        (date(2015, 3, 1), 0, 0, None, 2, 0.75, 1),
    ]


def test_interrupted_refresh_resumes_and_rewrites_only_changed_partitions(
    spark, data, tmp_path
):
    history = [
        make_trip(datetime(2015, month, day), month)
        for month in (1, 3, 4, 6)
        for day in (1, 20)
    ]
    feed = [
        make_trip(datetime(2015, 2, 28, 23), 7, tip=4.0, batch_no=1),
        make_trip(datetime(2015, 4, 10), 8, batch_no=2),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    workflow.warehouse_refresh(
        spark, data(trips=history, model_trees=[STUMP]), warehouse.path
    )
    old_feature_files, old_prediction_files = (
        set(table.read().inputFiles())
        for table in (warehouse.features, warehouse.predictions)
    )

    data_dir = data(trips=history, trip_feed=feed, model_trees=[STUMP])
    with crash_before_publishing("/predictions/"):
        workflow.warehouse_refresh(spark, data_dir, warehouse.path)
    refreshed = workflow.warehouse_refresh(spark, data_dir, warehouse.path)
    columns = [
        "pickup_datetime",
        "rolling_avg_tip_3h",
        "prev_trip_distance",
        "predictions",
        "tip_probability",
    ]
    assert [row[1:] for row in collect_sorted_tuples(refreshed.select(columns))] == [
        *[(1.0, 0, 1, 0.5), (1.0, 1, 1, 0.5), (4.0, 1, 1, 0.75), (2.5, 7, 1, 0.75)],
        *[(1.0, prev_distance, 1, 0.75) for prev_distance in (3, 3, 4, 8, 4, 6)],
    ]
    assert get_partition_months(
        old_feature_files & set(warehouse.features.read().inputFiles())
    ) == {201501, 201506}
    assert get_partition_months(
        set(warehouse.predictions.read().inputFiles()) ^ old_prediction_files
    ) == {201502, 201504}


@pytest.mark.parametrize(
    "job",
    [
        features.feature_table,
        loading.trip_table_compact,
        reports.warehouse_sql_report,
        search.fallback_zone_search,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_inputs_return_no_rows(spark, data, job):
    assert job(spark, data()).collect() == []
