"""Test loading and feature jobs on small synthetic datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from cabrank.plans import feature_store, features, loading
from tests.made_up import timestamp_at, make_trip
from tests.support import collect_sorted_tuples

HOUR, DAY, WEEK = 3600, 86_400, 604_800

# Three rows pass validation, all with pickups in the first hour of a Saturday.
FEED = [
    make_trip(timestamp_at(0.9), tip=1.0, batch_no=1, passenger_count=255),
    make_trip(timestamp_at(1), tip=None, batch_no=1),
    make_trip(timestamp_at(5 * WEEK), fare=-1.0, tip=4.0, batch_no=2),
    make_trip(None, fare=float("nan"), batch_no=1),
    make_trip(datetime(2106, 1, 1), batch_no=2, passenger_count=-1),
    make_trip(timestamp_at(2), fare=float("inf"), batch_no=2, passenger_count=256),
    make_trip(timestamp_at(3), distance=1e39, batch_no=3),
]


def test_generous_tip_excludes_20_percent_unless_float_error_exceeds_threshold(
    spark, data
):
    rows = [
        make_trip(timestamp_at(0), tip=2.0),
        make_trip(timestamp_at(DAY + HOUR), fare=3.0, tip=0.6),
        make_trip(timestamp_at(2 * DAY), tip=None),
    ]
    rows += [
        make_trip(timestamp_at(0), fare=None),
        make_trip(timestamp_at(-2 * DAY - 1)),
    ]
    features_df = features.row_features(spark, data(trips=rows)).drop(
        "trip_distance", "fare_amount", "tip_amount"
    )
    assert [row[1:] for row in collect_sorted_tuples(features_df)] == [
        (0, 6, 1, 0.2, 0),
        (1, 7, 1, 0.2, 1),
        (0, 1, 0, None, 0),
    ]


def test_rolling_mean_includes_tied_timestamps_and_rounds_half_even(spark, data):
    rows = [
        make_trip(timestamp_at(0), tip=0.125),
        make_trip(timestamp_at(0), tip=0.375),
        make_trip(timestamp_at(3 * HOUR), tip=1.0),
    ]
    rows += [
        make_trip(timestamp_at(3 * HOUR + 1), tip=None),
        make_trip(timestamp_at(DAY), tip=None),
    ]
    means = [
        row[2:]
        for row in collect_sorted_tuples(features.rolling_mean(spark, data(trips=rows)))
    ]
    assert means == [(0.12, 0.25), (0.38, 0.25), (1.0, 0.5), (None, 1.0), (None, None)]


def test_lag_orders_null_distances_first_and_spans_years(spark, data):
    rows = [
        make_trip(timestamp_at(0), 0.125),
        make_trip(timestamp_at(0), None),
        make_trip(datetime(2041, 1, 1), 2.0),
        make_trip(datetime(2041, 1, 1), 2.0),
    ]
    lags = [
        row[1:]
        for row in collect_sorted_tuples(features.lag_feature(spark, data(trips=rows)))
    ]
    assert lags == [(None, 0.0), (0.125, None), (2.0, 0.12), (2.0, 2.0)]


def test_null_zones_share_one_window_partition(spark, data):
    rows = [
        make_trip(timestamp_at(0), 1.0, tip=1.0),
        make_trip(timestamp_at(1), 2.0, tip=9.0, pickup_zone_id=7),
        make_trip(timestamp_at(3 * HOUR), 3.0, tip=2.0),
    ]
    assert collect_sorted_tuples(
        features.zone_window_features(spark, data(trips=rows))
    ) == [
        (None, timestamp_at(0), 1.0, 1, 1.0, 0.0),
        (None, timestamp_at(3 * HOUR), 3.0, 2, 1.5, 1.0),
        (7, timestamp_at(1), 2.0, 1, 9.0, 0.0),
    ]


def test_training_features_exclude_trips_from_same_second(spark, data):
    tips = [(0, 1.0), (0, None), (HOUR, 3.0), (WEEK, 8.0), (WEEK + 1, 0.0)]
    data_dir = data(
        trips=[make_trip(timestamp_at(seconds), tip=tip) for seconds, tip in tips]
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            features.prior_window_features(spark, data_dir)
        )
    ] == [
        *[(0, None, None, None)] * 2,
        (2, 1.0, 1.0, 1.0),
        (0, None, None, 2.0),
        (1, 8.0, 8.0, 5.5),
    ]
    as_of_features = [
        row[3:]
        for row in collect_sorted_tuples(
            feature_store.store_feature_as_of(spark, data_dir)
        )
    ]
    assert as_of_features == [(0, None), (0, None), (0, None), (2, 1.0), (3, 4.5)]


def test_duplicate_zones_do_not_fan_out_trips_and_zone_type_is_case_sensitive(
    spark, data
):
    airport = {
        "zone_id": 1,
        "borough": "A",
        "zone_type": "Airport",
        "centre_lon": 5.0,
        "centre_lat": 6.0,
    }
    rows = [
        make_trip(
            timestamp_at(6 * HOUR - 1), tip=3.0, pickup_zone_id=1, dropoff_zone_id=9
        )
    ]
    rows += [
        make_trip(timestamp_at(6 * HOUR), pickup_zone_id=2),
        make_trip(
            timestamp_at(22 * HOUR), tip=None, pickup_zone_id=1, dropoff_zone_id=1
        ),
    ]
    data_dir = data(
        trips=rows, zones=[airport, airport, {"zone_id": 2, "zone_type": "airport"}]
    )
    airport_attrs = ("A", 5.0, 6.0)
    null_attrs = (None, None, None)
    zone_attrs = [
        row[3:]
        for row in collect_sorted_tuples(features.trip_zone_lookup(spark, data_dir))
    ]
    assert zone_attrs == [
        airport_attrs + null_attrs,
        null_attrs + null_attrs,
        airport_attrs + airport_attrs,
    ]
    assert collect_sorted_tuples(features.tip_rate_by_flags(spark, data_dir)) == [
        (0, 1, 0, 1, 0.0),
        (1, 1, 1, 2, 0.5),
    ]


def test_clamping_preserves_nulls_and_boundary_values(spark, data):
    rows = [
        make_trip(timestamp_at(0), 51.0, 0.0, -1.0, dropoff_datetime=timestamp_at(-5)),
        make_trip(timestamp_at(1), None, None, None),
    ]
    rows += [
        make_trip(
            timestamp_at(2), 0.1, 200.0, 50.0, dropoff_datetime=timestamp_at(7202)
        )
    ]
    assert collect_sorted_tuples(
        features.clamp_trip_measures(spark, data(trips=rows))
    ) == [
        (timestamp_at(0), timestamp_at(60), 50.0, 2.5, 0.0, 4),
        (timestamp_at(1), None, None, None, None, 0),
        (timestamp_at(2), timestamp_at(7202), pytest.approx(0.1), 200.0, 50.0, 0),
    ]


def test_feed_reports_first_validation_error_per_row_and_loads_valid_rows(spark, data):
    data_dir = data(trip_feed=FEED)
    assert collect_sorted_tuples(loading.trip_feed_validation(spark, data_dir)) == [
        *[(1, "no_pickup", 1), (1, "valid", 2)],
        *[
            (2, "bad_passenger_count", 1),
            (2, "pickup_out_of_range", 1),
            (2, "valid", 1),
        ],
        (3, "not_finite", 1),
    ]
    loaded_df = loading.trip_load(spark, data_dir).select(
        "pickup_datetime", "passenger_count", "pickup_month"
    )
    assert collect_sorted_tuples(loaded_df) == [
        (timestamp_at(0), 255, 201501),
        (timestamp_at(1), None, 201501),
        (timestamp_at(5 * WEEK), None, 201502),
    ]
    assert collect_sorted_tuples(loading.trip_load_resume(spark, data_dir)) == [
        (1, 201501, 2, 1.0),
        (2, 201502, 1, 4.0),
    ]


def test_hourly_states_merge_sums_instead_of_averaging_means(spark, data):
    history = [
        make_trip(timestamp_at(0), tip=2.0),
        make_trip(timestamp_at(0), tip=3.0),
        make_trip(timestamp_at(DAY), tip=7.0),
        make_trip(timestamp_at(HOUR), tip=None),
    ]
    data_dir = data(trips=history, trip_feed=FEED)
    expected = {
        feature_store.feature_state_partials: [
            (1, 0, 6, 1.0, 1, 2),
            (2, 0, 6, 4.0, 1, 1),
        ],
        feature_store.feature_state_compact: [
            (0, 6, 10.0, 4, 5),
            (0, 7, 7.0, 1, 1),
            (1, 6, 0.0, 0, 1),
        ],
        feature_store.hourly_feature_store: [
            (0, 6, 2.5, 5),
            (0, 7, 7.0, 1),
            (1, 6, None, 1),
        ],
        feature_store.store_feature_join: [
            (n, timestamp_at(s), 0, 6, 2, 2.5)
            for n, s in [(1, 0), (1, 1), (2, 5 * WEEK)]
        ],
        feature_store.feature_state_rollup: [
            ("all", None, None, 4.0, 4),
            *[("day", None, 6, 2.5, 3), ("day", None, 7, 7.0, 1)],
            *[("hour", 0, None, 4.0, 3), ("hour", 1, None, None, 1)],
        ],
    }
    assert {
        job: collect_sorted_tuples(job(spark, data_dir)) for job in expected
    } == expected


def test_month_partitions_and_time_range_boundaries(spark, data):
    jan_1 = datetime(2015, 1, 1)
    jan_2 = datetime(2015, 1, 2)
    mar_1 = datetime(2015, 3, 1)
    mar_1_plus_1s = mar_1.replace(second=1)
    data_dir = data(
        trips=[
            make_trip(jan_1),
            make_trip(jan_2),
            make_trip(mar_1, fare=None),
            make_trip(mar_1_plus_1s, fare=None),
        ]
    )
    months = collect_sorted_tuples(loading.month_partitioned_write(spark, data_dir))
    assert months == [
        (201501, 2, jan_1, jan_2, 20.0),
        (201503, 2, mar_1, mar_1_plus_1s, None),
    ]
    assert [
        row[:2]
        for row in collect_sorted_tuples(loading.time_range_scan(spark, data_dir))
    ] == [
        *[("closed", jan_1), ("closed", jan_2), ("closed", mar_1)],
        ("half_open", jan_1),
        *[("open", mar_1), ("open", mar_1_plus_1s)],
    ]
