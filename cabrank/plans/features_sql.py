"""DuckDB reference queries for the jobs in ``features``."""

from cabrank.plans.shared_sql import (
    DISTINCT_ZONES,
    WEEKEND,
    WEEKLY_HOUR,
    generous_tip_label,
    rounded,
    trailing_window,
)

_FARE = rounded("fare_amount", 2)
_TRIP_ORDER = "ORDER BY pickup_datetime, trip_distance NULLS FIRST"


def features_of(trips: str) -> str:
    """Build the feature table query for the given trips table or subquery."""
    return f"""
WITH windowed AS (
    SELECT *, avg(tip_amount::DOUBLE) OVER {trailing_window(10800)} AS mean_tip,
           lag(trip_distance, 1, 0) OVER (
               {_TRIP_ORDER}, fare_amount, tip_amount NULLS FIRST, passenger_count NULLS FIRST) AS previous
    FROM {trips} WHERE {_FARE} > 0)
SELECT pickup_datetime, {WEEKLY_HOUR}, {WEEKEND} AS is_weekend,
       {rounded("trip_distance", 2)} AS trip_distance, passenger_count, {_FARE} AS fare_amount,
       {rounded("mean_tip", 3)} AS rolling_avg_tip_3h, {rounded("previous", 2)} AS prev_trip_distance,
       {generous_tip_label(_FARE)} AS target
FROM windowed
"""


FEATURE_TABLE = features_of(
    "(FROM trips WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-03-01')"
)

ROW_FEATURES = f"""
SELECT pickup_datetime, {WEEKLY_HOUR}, {WEEKEND} AS is_weekend, trip_distance, fare_amount, tip_amount,
       {rounded("tip_amount::DOUBLE / fare_amount::DOUBLE", 3)} AS tip_ratio, {generous_tip_label()} AS target
FROM trips WHERE pickup_datetime >= '2015-01-01' AND fare_amount > 0
"""

ROLLING_MEAN = f"""
WITH in_cents AS (SELECT *, {rounded("tip_amount::DOUBLE * 100", 0)} AS cents FROM trips),
windowed AS (
    SELECT *, 10 * sum(cents) OVER w / nullif(count(cents) OVER w, 0) AS thousandths
    FROM in_cents WINDOW w AS {trailing_window(10800)})
SELECT pickup_datetime, fare_amount, cents / 100 AS tip_amount,
       {rounded("thousandths", 0)} / 1000 AS rolling_avg_tip_3h
FROM windowed
"""

LAG_FEATURE = f"""
SELECT pickup_datetime, trip_distance, {rounded("previous", 2)} AS prev_trip_distance
FROM (SELECT *, lag(trip_distance, 1, 0) OVER ({_TRIP_ORDER}) AS previous FROM trips)
"""

ZONE_WINDOW_FEATURES = f"""
WITH windowed AS (
    SELECT *, count(*) OVER w AS trips_3h, avg(tip_amount::DOUBLE) OVER w AS mean_tip,
           lag(trip_distance, 1, 0) OVER (PARTITION BY pickup_zone_id {_TRIP_ORDER}) AS previous
    FROM trips WINDOW w AS {trailing_window(10800, "PARTITION BY pickup_zone_id")})
SELECT pickup_zone_id, pickup_datetime, trip_distance, trips_3h,
       {rounded("mean_tip", 3)} AS rolling_avg_tip_3h, {rounded("previous", 2)} AS prev_trip_distance
FROM windowed
"""

PRIOR_WINDOW_FEATURES = f"""
SELECT pickup_datetime, tip_amount,
       count(*) OVER {trailing_window(10800, until="1 PRECEDING")} AS prior_trips_3h,
       avg(tip_amount::DOUBLE) OVER {trailing_window(3600, until="1 PRECEDING")} AS prior_avg_tip_1h,
       avg(tip_amount::DOUBLE) OVER {trailing_window(10800, until="1 PRECEDING")} AS prior_avg_tip_3h,
       avg(tip_amount::DOUBLE) OVER {trailing_window(604800, until="1 PRECEDING")} AS prior_avg_tip_7d
FROM trips
"""

TRIP_ZONE_LOOKUP = f"""
SELECT pickup_datetime, pickup_zone_id, dropoff_zone_id,
       p.borough AS pickup_borough, p.centre_lon AS pickup_centre_lon, p.centre_lat AS pickup_centre_lat,
       d.borough AS dropoff_borough, d.centre_lon AS dropoff_centre_lon, d.centre_lat AS dropoff_centre_lat
FROM trips
LEFT JOIN {DISTINCT_ZONES} p ON p.zone_id = pickup_zone_id
LEFT JOIN {DISTINCT_ZONES} d ON d.zone_id = dropoff_zone_id
"""

TIP_RATE_BY_FLAGS = f"""
SELECT (hour(pickup_datetime) NOT BETWEEN 6 AND 21)::INT AS is_night, {WEEKEND} AS is_weekend,
       if(zone_type = 'Airport', 1, 0) AS is_airport, count(*) AS trips, avg({generous_tip_label()}) AS positive_share
FROM trips LEFT JOIN {DISTINCT_ZONES} ON zone_id = pickup_zone_id
WHERE fare_amount > 0 GROUP BY ALL
"""


def _clamp(value: str, low: str, high: str) -> str:
    return f"if({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"


CLAMP_TRIP_MEASURES = f"""
WITH timed AS (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration FROM trips),
clamped AS (
    SELECT *, {_clamp("duration", "60", "7200")} AS seconds,
           {_clamp("trip_distance", "0.1::FLOAT", "50::FLOAT")} AS miles,
           {_clamp("fare_amount", "2.5::FLOAT", "200::FLOAT")} AS fare,
           {_clamp("tip_amount", "0::FLOAT", "50::FLOAT")} AS tip
    FROM timed)
SELECT pickup_datetime, pickup_datetime + to_seconds(seconds) AS dropoff_datetime,
       miles AS trip_distance, fare AS fare_amount, tip AS tip_amount,
       if(seconds <> duration, 1, 0) + if(miles <> clamped.trip_distance, 1, 0)
           + if(fare <> clamped.fare_amount, 1, 0) + if(tip <> clamped.tip_amount, 1, 0) AS clamped_values
FROM clamped
"""
