import math
from datetime import datetime

import numpy as np
import pytest

from cabrank.functions import numbers, times, trips, vectors
from cabrank.functions.times import Period
from cabrank.operators.cleaning import clamp_measures
from cabrank.sources.inputs import create_local_df, read_input
from tests import odd_inputs
from tests.draws import RandomStreams
from tests.support import make_input_df


def values(spark, data_type, inputs, expression):
    df = create_local_df(spark, [(value,) for value in inputs], {"x": data_type})
    return [row[0] for row in df.select(expression).collect()]


def test_rounding_scales_first_then_rounds_half_even(spark):
    assert values(
        spark, "double", [0.125, 0.375, 1.015, None], numbers.round_half_even("x", 2)
    ) == [0.12, 0.38, 1.01, None]


def test_clamp_preserves_null(spark):
    assert values(spark, "double", [-1, 2, 9, None], numbers.clamp("x", 0.0, 5.0)) == [
        0,
        2,
        5,
        None,
    ]


def test_clamping_is_idempotent(spark, odd_dir):
    clamped_twice_df = clamp_measures(
        clamp_measures(read_input(spark, odd_dir, "trips"))
    )
    assert clamped_twice_df.filter("clamped_values > 0").isEmpty()


def test_sigmoid_saturates(spark):
    assert values(spark, "double", [-1e6, 0, 1e6], numbers.sigmoid("x")) == [0, 0.5, 1]


def test_label_uses_ratio_of_stored_floats(spark):
    cases = [(2, 10), (0.6, 3), (None, 10), (5, 0), (5, None)]
    trips_df = make_input_df(
        spark,
        "trips",
        [{"tip_amount": tip, "fare_amount": fare} for tip, fare in cases],
    )
    assert [row[0] for row in trips_df.select(trips.is_generous_tip()).collect()] == [
        0,
        1,
        0,
        0,
        0,
    ]


def test_week_runs_from_monday_to_sunday(spark):
    days = [datetime(2015, 1, day) for day in (2, 3, 4, 5)]
    assert values(spark, "timestamp_ntz", days, times.day_of_week("x")) == [5, 6, 7, 1]
    assert values(spark, "timestamp_ntz", days, times.is_weekend("x")) == [0, 1, 1, 0]


def test_timestamp_truncation_floors_in_dst_gap_and_before_epoch(spark):
    timestamps = [
        datetime(2015, 3, 8, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 58, 700_000),
    ]
    truncated = [timestamp.replace(microsecond=0) for timestamp in timestamps]
    assert (
        values(spark, "timestamp_ntz", timestamps, times.truncate_to_seconds("x"))
        == truncated
    )
    assert values(spark, "timestamp_ntz", truncated, times.epoch_seconds("x")) == [
        1425781800,
        -2,
    ]


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (Period(), [True, True, True]),
        (Period(datetime(2014, 12, 1), datetime(2015, 1, 1)), [True, True, True]),
        (Period.of_month(201412), [True, True, False]),
        (Period.after(datetime(2014, 12, 1)), [False, True, True]),
    ],
)
def test_period_boundaries(spark, period, expected):
    timestamps = [
        datetime(2014, 12, 1),
        datetime(2014, 12, 31, 23, 59, 59, 999_999),
        datetime(2015, 1, 1),
    ]
    assert values(spark, "timestamp_ntz", timestamps, period.contains("x")) == expected


def test_trip_key_can_be_recomputed_outside_spark(spark):
    measures = [
        (None, 10.5),
        (10.5, None),
        (-0.001, 0.125),
        (1e15, -3.0),
        (9.2e16, 9.3e16),
        (1e17, 3e20),
    ]
    measures += [
        (-1.2345678 * 2.0**power, 2.0**power) for power in range(55, 128)
    ] + [(3.4028234e38, -3.4028234e38)]
    rows = [
        {"pickup_datetime": datetime(2015, 1, 3), "trip_distance": d, "fare_amount": f}
        for d, f in measures
    ]
    keys = make_input_df(spark, "trips", rows).select(trips.trip_key()).collect()
    assert [key for (key,) in keys] == [odd_inputs.trip_key(row) for row in rows]


def test_trip_key_distinguishes_amounts_beyond_int64_range(spark):
    rows = [
        {"pickup_datetime": datetime(2015, 1, 3), "fare_amount": fare}
        for fare in (None, 1e30, 3e38)
    ]
    assert (
        make_input_df(spark, "trips", rows)
        .select(trips.trip_key().alias("key"))
        .dropna()
        .distinct()
        .count()
        == 3
    )


def test_vector_validation_error_precedence(spark):
    cases = [
        None,
        [],
        [math.nan],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [0, -0.0],
        [0, 1e-45],
    ]
    expected = [
        "missing",
        *["wrong_size"] * 2,
        *["not_finite"] * 3,
        "placeholder",
        None,
    ]
    assert (
        values(
            spark,
            "array<float>",
            cases,
            vectors.vector_validation_error("x", dimensions=2),
        )
        == expected
    )


def test_unit_vector_preserves_zero_vector(spark):
    actual = values(
        spark, "array<float>", [[3, 4], [0, 0], None], vectors.unit_vector("x")
    )
    assert actual == [pytest.approx([0.6, 0.8]), [0, 0], None]


def test_random_streams_match_distributions_regardless_of_partitioning(spark):
    rng = RandomStreams(7, "id")
    columns = [
        rng.uniform("a"),
        rng.normal("b", 5.0, 2.0),
        rng.choice("c", {1: 3, 0: 1}),
        rng.integer("d", 3),
    ]
    samples, partitioned_samples = (
        np.array(spark.range(0, 20_000, 1, num_partitions).select(columns).collect())
        for num_partitions in (1, 7)
    )
    assert (samples == partitioned_samples).all()
    assert samples.mean(axis=0) == pytest.approx([0.5, 5, 0.75, 1], abs=0.04)
    assert samples[:, 1].std() == pytest.approx(2, abs=0.04)
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03
