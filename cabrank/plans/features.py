"""Jobs that derive per-trip features from the trip history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, rint

from cabrank.functions.numbers import to_indicator, round_half_even, scale_and_round
from cabrank.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    Period,
    calendar_fields,
    is_night,
    is_weekend,
)
from cabrank.functions.trips import PICKUP_COLUMN, is_generous_tip, is_paid, tip_ratio
from cabrank.operators.cleaning import MEASURE_BOUNDS, clamp_measures
from cabrank.operators.windows import LagSpec, RollingSpec, with_window_features
from cabrank.operators.zones import AIRPORT, with_zones
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.schemas import FEATURES

FEATURE_PERIOD = Period(datetime(2015, 1, 1), datetime(2015, 3, 1))
SINCE_2015 = Period(datetime(2015, 1, 1))

ROLLING_TIP = RollingSpec("rolling_avg_tip_3h", "tip_amount", 3 * SECONDS_PER_HOUR)
PREVIOUS_DISTANCE = LagSpec("prev_trip_distance", "trip_distance")


def build_feature_table(trips: DataFrame) -> DataFrame:
    """Build features for trips with a rounded fare of at least one cent. Other trips are excluded from the windows."""
    rounded_fare = round_half_even("fare_amount", 2)
    tie_breakers = ("fare_amount", "tip_amount", "passenger_count")
    paid_trips = trips.filter(is_paid(rounded_fare)).select(
        PICKUP_COLUMN, "trip_distance", *tie_breakers
    )
    windowed = with_window_features(
        paid_trips,
        PICKUP_COLUMN,
        [ROLLING_TIP],
        replace(PREVIOUS_DISTANCE, ties=tie_breakers),
    )
    features = {
        **calendar_fields(PICKUP_COLUMN),
        "trip_distance": round_half_even("trip_distance", 2),
        "fare_amount": rounded_fare,
        "rolling_avg_tip_3h": round_half_even("rolling_avg_tip_3h", 3),
        "prev_trip_distance": round_half_even("prev_trip_distance", 2),
        "target": is_generous_tip(fare=rounded_fare),
    }
    return windowed.withColumns(features).select(*FEATURES)


def feature_table(
    spark: SparkSession, data_dir: InputSource, period: Period = FEATURE_PERIOD
) -> DataFrame:
    """Compute calendar fields, rounded measures, the 3-hour mean tip, the previous distance and the label.

    The mean includes the trip's own tip, from which the label is derived, so it causes target leakage.
    For a mean that is safe to train on, see ``prior_window_features``.
    """
    return build_feature_table(
        read_input(spark, data_dir, "trips").filter(period.contains(PICKUP_COLUMN))
    )


def row_features(
    spark: SparkSession, data_dir: InputSource, period: Period = SINCE_2015
) -> DataFrame:
    """Compute calendar fields, the tip ratio and the label for each paid trip, without a shuffle."""
    trips = read_input(spark, data_dir, "trips").filter(
        period.contains(PICKUP_COLUMN) & is_paid()
    )
    return trips.select(
        PICKUP_COLUMN,
        *(value.alias(name) for name, value in calendar_fields(PICKUP_COLUMN).items()),
        "trip_distance",
        "fare_amount",
        "tip_amount",
        round_half_even(tip_ratio(), 3).alias("tip_ratio"),
        is_generous_tip().alias("target"),
    )


def rolling_mean(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each trip with the trailing 3-hour mean tip, rounding tips to cents before averaging."""
    # Integer thousandths sum exactly, so floating-point error cannot hide a rounding tie in the mean.
    trips = read_input(spark, data_dir, "trips").select(
        PICKUP_COLUMN,
        "fare_amount",
        (scale_and_round("tip_amount", 2) * 10).alias("thousandths"),
    )
    return with_window_features(
        trips, PICKUP_COLUMN, [RollingSpec("mean", "thousandths", 3 * SECONDS_PER_HOUR)]
    ).select(
        PICKUP_COLUMN,
        "fare_amount",
        (col("thousandths") / 1000).alias("tip_amount"),
        (rint("mean") / 1000).alias("rolling_avg_tip_3h"),
    )


def lag_feature(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each trip with the previous trip's distance, using a global ordering by pickup time."""
    trips = read_input(spark, data_dir, "trips").select(PICKUP_COLUMN, "trip_distance")
    lagged = with_window_features(trips, PICKUP_COLUMN, lag=PREVIOUS_DISTANCE)
    return lagged.withColumn(
        "prev_trip_distance", round_half_even("prev_trip_distance", 2)
    )


def zone_window_features(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the 3-hour trip count and mean tip, and the previous distance, partitioned by pickup zone."""
    base_cols = ["pickup_zone_id", PICKUP_COLUMN, "trip_distance"]
    trips = read_input(spark, data_dir, "trips").select(*base_cols, "tip_amount")
    rolling_spec = replace(ROLLING_TIP, count_name="trips_3h")
    return with_window_features(
        trips, PICKUP_COLUMN, [rolling_spec], PREVIOUS_DISTANCE, by=["pickup_zone_id"]
    ).select(
        *base_cols,
        "trips_3h",
        round_half_even("rolling_avg_tip_3h", 3).alias("rolling_avg_tip_3h"),
        round_half_even("prev_trip_distance", 2).alias("prev_trip_distance"),
    )


def prior_window_features(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute trailing 1-hour, 3-hour and 7-day mean tips, excluding the trip's own pickup second."""
    rolling_specs = [
        RollingSpec(
            "prior_avg_tip_1h", "tip_amount", SECONDS_PER_HOUR, own_second=False
        ),
        RollingSpec(
            "prior_avg_tip_3h",
            "tip_amount",
            3 * SECONDS_PER_HOUR,
            own_second=False,
            count_name="prior_trips_3h",
        ),
        RollingSpec(
            "prior_avg_tip_7d", "tip_amount", 7 * SECONDS_PER_DAY, own_second=False
        ),
    ]
    trips = read_input(spark, data_dir, "trips").select(PICKUP_COLUMN, "tip_amount")
    mean_cols = [spec.name for spec in rolling_specs]
    return with_window_features(trips, PICKUP_COLUMN, rolling_specs).select(
        PICKUP_COLUMN, "tip_amount", "prior_trips_3h", *mean_cols
    )


def trip_zone_lookup(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Enrich each trip with the borough and centre coordinates of its pickup and dropoff zones."""
    base_cols = [PICKUP_COLUMN, "pickup_zone_id", "dropoff_zone_id"]
    trips = read_input(spark, data_dir, "trips").select(base_cols)
    zones = read_input(spark, data_dir, "zones")
    enriched_trips = with_zones(
        trips, zones, ["borough", "centre_lon", "centre_lat"], ["pickup", "dropoff"]
    )
    return enriched_trips.select(
        *base_cols, *(name for name in enriched_trips.columns if name not in base_cols)
    )


def tip_rate_by_flags(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the generous tip rate of paid trips, grouped by night, weekend and airport flags."""
    paid_trips = read_input(spark, data_dir, "trips").filter(is_paid())
    airports = read_input(spark, data_dir, "zones").filter(col("zone_type") == AIRPORT)
    flags = {
        "is_night": is_night(PICKUP_COLUMN),
        "is_weekend": is_weekend(PICKUP_COLUMN),
        "is_airport": to_indicator(isnotnull("pickup_zone_type")),
    }
    by_flags = (
        with_zones(paid_trips, airports, ["zone_type"])
        .withColumns(flags)
        .groupBy(*flags)
    )
    return by_flags.agg(
        count("*").alias("trips"), avg(is_generous_tip()).alias("positive_share")
    )


def clamp_trip_measures(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Clamp each trip's distance, fare, tip and duration to plausible ranges."""
    clamped = clamp_measures(read_input(spark, data_dir, "trips"))
    return clamped.select(
        PICKUP_COLUMN, "dropoff_datetime", *MEASURE_BOUNDS, "clamped_values"
    )
