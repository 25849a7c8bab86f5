"""Validate raw trips against the trip table schema and clamp outliers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when, year

from cabrank.functions.numbers import clamp, to_indicator
from cabrank.functions.times import add_seconds, seconds_between, truncate_to_seconds
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.sources.schemas import TRIP_FLOATS, TRIPS

VALID = "valid"

# Inclusive ranges accepted by the trip table.
PICKUP_YEAR_RANGE = (1970, 2105)
PASSENGER_COUNT_RANGE = (0, 255)

# Plausible ranges for distance (miles), fare and tip amounts, and duration (seconds).
MEASURE_BOUNDS = {
    "trip_distance": (0.1, 50.0),
    "fare_amount": (2.5, 200.0),
    "tip_amount": (0.0, 50.0),
}
DURATION_BOUNDS = (60, 7200)


def validation_status() -> Column:
    """Return the first rejection reason for a raw trip, or ``valid`` if it passes all checks."""
    # Spark orders NaN above infinity and ``greatest`` skips nulls, so one comparison covers all float columns.
    max_abs_value = greatest(*(F.abs(name) for name in TRIP_FLOATS)).cast("float")
    return (
        when(isnull(PICKUP_COLUMN), "no_pickup")
        .when(~year(PICKUP_COLUMN).between(*PICKUP_YEAR_RANGE), "pickup_out_of_range")
        .when(
            ~col("passenger_count").between(*PASSENGER_COUNT_RANGE),
            "bad_passenger_count",
        )
        .when(max_abs_value >= math.inf, "not_finite")
        .otherwise(VALID)
    )


def select_valid_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the valid rows, cast to the trip table schema, with their ``batch_no``."""
    timestamps = {
        name: truncate_to_seconds(name)
        for name, dtype in TRIPS.items()
        if dtype == "timestamp_ntz"
    }
    # ``TRY_CAST`` cannot fail if the optimizer pushes a downstream filter ahead of the validation filter.
    casts = [f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in TRIPS.items()]
    return (
        raw_trips.filter(validation_status() == VALID)
        .withColumns(timestamps)
        .selectExpr("batch_no", *casts)
    )


def rejected_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the rejection reason in the ``verdict`` column."""
    return raw_trips.withColumn("verdict", validation_status()).filter(
        col("verdict") != VALID
    )


def clamp_measures(trips: DataFrame) -> DataFrame:
    """Clamp distance, fare, tip and duration, and count the changes in ``clamped_values``."""
    duration = seconds_between(PICKUP_COLUMN, "dropoff_datetime")
    clamped_cols = {
        "dropoff_datetime": add_seconds(
            PICKUP_COLUMN, clamp(duration, *DURATION_BOUNDS)
        )
    }
    clamped_count = to_indicator(~duration.between(*DURATION_BOUNDS))
    for name, bounds in MEASURE_BOUNDS.items():
        low, high = (lit(bound).cast("float") for bound in bounds)
        clamped_cols[name] = clamp(name, low, high)
        clamped_count += to_indicator(~col(name).between(low, high))
    return trips.withColumns({**clamped_cols, "clamped_values": clamped_count})
