import math

import pytest

from cabrank.operators import hourly
from cabrank.operators.cleaning import select_valid_trips
from cabrank.plans import feature_store_sql, loading, loading_sql
from cabrank.sources.inputs import read_input
from cabrank.sources.schemas import TRIP_FEED, TRIPS
from cabrank.sources.warehouse import HISTORY, Warehouse
from tests.support import assert_same_rows, crash_before_publishing, run_duckdb_query


@pytest.mark.parametrize("crashing_table", ["/trips/", "/hourly_states/"])
def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, crashing_table):
    warehouse = Warehouse(spark)
    feed_df = read_input(spark, odd_dir, "trip_feed")
    with crash_before_publishing(crashing_table):
        warehouse.load_feed(feed_df, max_batches=3)
    restarted = Warehouse(spark, warehouse.path)
    restarted.load_feed(feed_df)
    restarted.load_feed(feed_df)

    stored_df = restarted.trips.read()
    rejected_df = restarted.rejected_trips.read()
    assert_same_rows(
        stored_df.select(*TRIPS, "pickup_month"),
        run_duckdb_query(odd_dir, loading_sql.TRIP_LOAD),
    )
    assert_same_rows(
        restarted.hourly.states(),
        run_duckdb_query(odd_dir, feature_store_sql.FEATURE_STATE_PARTIALS),
    )
    assert stored_df.count() + rejected_df.count() == feed_df.count()
    assert rejected_df.select(*TRIP_FEED).exceptAll(feed_df).isEmpty()


def test_merge_preserves_existing_files_and_is_idempotent(spark, odd_dir):
    warehouse = Warehouse(spark)
    incoming_df = select_valid_trips(read_input(spark, odd_dir, "trip_feed"))
    history_files = warehouse.trips.append(
        read_input(spark, odd_dir, "trips"), HISTORY
    ).inputFiles()
    assert not warehouse.merge_trips(incoming_df).isEmpty()
    assert warehouse.merge_trips(incoming_df).isEmpty()
    assert set(history_files) < set(warehouse.trips.read().inputFiles())
    assert (
        hourly.finalize_states(warehouse.hourly.states(), by=[]).first().trip_count
        == warehouse.trips.read().count()
    )


def test_trip_table_compaction_does_not_double_count_rows(spark, odd_dir):
    warehouse = Warehouse(spark)
    trips_df = read_input(spark, odd_dir, "trips").where("month(pickup_datetime) = 5")
    warehouse.insert_trips(trips_df)
    warehouse.trips.append(trips_df)
    warehouse.trips.compact()
    warehouse.hourly.follow(warehouse.trips)
    assert len(warehouse.trips.read().inputFiles()) == 1
    assert (
        hourly.finalize_states(warehouse.hourly.states(), by=[]).first().trip_count
        == 2 * trips_df.count()
    )


def test_compaction_sorts_and_rewrites_only_fragmented_partitions(
    spark, odd_dir, tmp_path
):
    compacted_df = loading.trip_table_compact(
        spark, odd_dir, str(tmp_path), rows_per_file=40
    )
    loaded_df = select_valid_trips(read_input(spark, odd_dir, "trip_feed")).select(
        *TRIPS
    )
    assert_same_rows(
        compacted_df.select(*TRIPS),
        read_input(spark, odd_dir, "trips").union(loaded_df),
    )
    for _, month_pdf in compacted_df.toPandas().groupby("pickup_month"):
        file_ranges = month_pdf.groupby("file_no")["pickup_datetime"].agg(
            ["min", "max"]
        )
        assert list(file_ranges.index) == list(range(1, len(file_ranges) + 1)) and len(
            file_ranges
        ) <= math.ceil(len(month_pdf) / 40)
        assert file_ranges.stack().is_monotonic_increasing

    warehouse = Warehouse(spark, str(tmp_path))
    compacted_files = set(warehouse.trips.read().inputFiles())
    warehouse.load_feed(read_input(spark, odd_dir, "trip_feed"))
    warehouse.insert_trips(compacted_df.where("pickup_month = 201505").limit(1))
    with crash_before_publishing("/trips/"):
        warehouse.trips.compact(40)
    warehouse.trips.compact(40)
    warehouse.hourly.follow(warehouse.trips)
    assert {
        file.split("/")[-2]
        for file in compacted_files - set(warehouse.trips.read().inputFiles())
    } == {"pickup_month=201505"}
    trip_count = (
        hourly.finalize_states(warehouse.hourly.states(), by=[]).first().trip_count
    )
    assert trip_count == warehouse.trips.read().count() == compacted_df.count() + 1
