from datetime import datetime

from cabrank.operators import hourly
from cabrank.operators.cleaning import select_valid_trips
from cabrank.sources.hourly_store import HourlyStore
from cabrank.sources.inputs import read_input
from cabrank.sources.tables import SourceBatches
from cabrank.sources.window_store import WindowStore
from cabrank.sources.zone_store import ZoneStore
from tests.support import (
    assert_same_rows,
    crash_before_publishing,
    make_input_df,
    collect_sorted_tuples,
)


def make_trips_df(spark, *pickups, tips=(1.0,)):
    rows = [
        {"pickup_datetime": pickup, "tip_amount": tip, "trip_distance": pickup.day}
        for pickup in pickups
        for tip in tips
    ]
    return make_input_df(spark, "trips", rows)


def test_hourly_states_stay_correct_after_replays_and_failed_compaction(spark):
    store = HourlyStore(spark)
    monday = datetime(2015, 1, 5, 9)
    store.add(make_trips_df(spark, monday, tips=[1, 2, 3]), SourceBatches("test", [1]))
    store.add(make_trips_df(spark, monday, tips=[None]), SourceBatches("test", [2]))
    with crash_before_publishing("hourly-states"):
        store.compact()
    store.compact()
    assert store.states().count() == 1

    store.add(make_trips_df(spark, monday, tips=[1, 2, 3]), SourceBatches("test", [1]))
    store.add(make_trips_df(spark, monday, tips=[10]), SourceBatches("test", [3]))
    assert collect_sorted_tuples(hourly.finalize_states(store.states())) == [
        (9, 1, 4.0, 5)
    ]


def test_rollup_of_empty_store_returns_grand_total_row(spark):
    assert collect_sorted_tuples(hourly.rollup(HourlyStore(spark).states())) == [
        ("all", None, None, None, 0)
    ]


def test_incremental_window_update_matches_full_rebuild(spark, odd_dir):
    history_df = read_input(spark, odd_dir, "trips")
    late_df = select_valid_trips(read_input(spark, odd_dir, "trip_feed"))
    incremental_store = WindowStore(spark)
    rebuilt_store = WindowStore(spark)
    incremental_store.rebuild(history_df)
    incremental_store.add(late_df, SourceBatches("late"))
    assert incremental_store.add(late_df, SourceBatches("late")).isEmpty()
    rebuilt_store.rebuild(history_df.unionByName(late_df.drop("batch_no")))
    assert_same_rows(incremental_store.table.read(), rebuilt_store.table.read())


def test_sparse_late_trips_update_windows_across_midnight_and_empty_days(spark):
    stored_pickups = [
        datetime(2015, 1, day, hour)
        for day in (1, 2, 5, 6, 7, 8, 12, 13, 20, 21, 22, 30)
        for hour in (1, 23)
    ]
    late_pickups = [
        datetime(2015, 1, 6, 0),
        datetime(2015, 1, 6, 23, 30),
        datetime(2015, 1, 16),
        datetime(2015, 1, 29, 22),
    ]
    incremental_store = WindowStore(spark)
    rebuilt_store = WindowStore(spark)
    incremental_store.rebuild(make_trips_df(spark, *stored_pickups))
    incremental_store.add(make_trips_df(spark, *late_pickups, tips=[5.0]))
    rebuilt_store.rebuild(
        make_trips_df(spark, *stored_pickups).union(
            make_trips_df(spark, *late_pickups, tips=[5.0])
        )
    )
    assert_same_rows(incremental_store.table.read(), rebuilt_store.table.read())


def test_incremental_update_rewrites_only_partitions_with_changed_features(spark):
    store = WindowStore(spark)
    store.rebuild(
        make_trips_df(
            spark, datetime(2015, 1, 9), datetime(2015, 3, 1, 1), datetime(2015, 4, 2)
        )
    )
    original_files = set(store.table.read().inputFiles())
    store.add(make_trips_df(spark, datetime(2015, 2, 28, 23), tips=[3.0]))

    assert original_files & set(store.table.read().inputFiles()) == set(
        store.table.read([201501, 201504]).inputFiles()
    )
    stored_df = store.table.read().select(
        "pickup_month", "rolling_avg_tip_3h", "distance_before"
    )
    assert collect_sorted_tuples(stored_df) == [
        (201501, 1, 0),
        (201502, 3, 9),
        (201503, 2, 28),
        (201504, 1, 1),
    ]


def test_small_vector_upserts_are_merged_on_read_until_compaction(
    spark, odd_dir, tmp_path
):
    store = ZoneStore(spark, str(tmp_path))
    store.replace(read_input(spark, odd_dir, "zones"))
    for batch_no, day in enumerate([9, 3]):
        vector_update = {
            "delivery_id": batch_no,
            "encoded_at": datetime(2015, 7, day),
            "zone_id": 1,
            "embedding": [day] * 384,
        }
        store.upsert_vectors(
            make_input_df(spark, "vector_feed", [vector_update]),
            SourceBatches("test", [batch_no]),
        )
    merged_on_read_df = store.read()
    assert store.table.version() == 1
    assert merged_on_read_df.filter("zone_id = 1").first().embedding == [9] * 384

    with crash_before_publishing("pending"):
        store.fold()
    assert_same_rows(store.read(), merged_on_read_df)
    store.fold()
    assert not store.pending.is_written()
    assert_same_rows(store.read(), merged_on_read_df)
