"""DuckDB reference queries for the jobs in ``feature_store``."""

from cabrank.plans.shared_sql import VALID_FEED, WEEKLY_HOUR, rounded, trailing_window

_HISTORY_AND_FEED = f"""(
    SELECT pickup_datetime, tip_amount, 0 AS added FROM trips
    UNION ALL SELECT pickup_datetime, tip_amount, 1 FROM {VALID_FEED})"""
_STATE_AGGREGATES = "coalesce(sum(tip_amount::DOUBLE), 0) AS tip_sum, count(tip_amount) AS tip_n, count(*) AS trip_n"
_FEATURE_AGGREGATES = (
    f"{rounded('avg(tip_amount::DOUBLE)', 3)} AS avg_tip, count(*) AS trip_count"
)

HOURLY_VALUES_OF_HISTORY = (
    f"SELECT {WEEKLY_HOUR}, {_FEATURE_AGGREGATES} FROM trips GROUP BY 1, 2"
)

HOURLY_FEATURE_STORE = f"SELECT {WEEKLY_HOUR}, {_FEATURE_AGGREGATES} FROM {_HISTORY_AND_FEED} GROUP BY 1, 2"

FEATURE_STATE_PARTIALS = f"SELECT batch_no, {WEEKLY_HOUR}, {_STATE_AGGREGATES} FROM {VALID_FEED} GROUP BY ALL"

FEATURE_STATE_COMPACT = (
    f"SELECT {WEEKLY_HOUR}, {_STATE_AGGREGATES} FROM {_HISTORY_AND_FEED} GROUP BY ALL"
)

FEATURE_STATE_ROLLUP = f"""
SELECT CASE WHEN hour_of_day IS NOT NULL THEN 'hour' WHEN day_of_week IS NOT NULL THEN 'day' ELSE 'all' END
           AS grain,
       hour_of_day, day_of_week, {_FEATURE_AGGREGATES}
FROM (SELECT {WEEKLY_HOUR}, tip_amount FROM trips) GROUP BY GROUPING SETS (hour_of_day, day_of_week, ())
"""

STORE_FEATURE_JOIN = f"""
SELECT batch_no, pickup_datetime, hour_of_day, day_of_week, coalesce(trip_count, 0) AS trip_count, avg_tip
FROM (SELECT *, {WEEKLY_HOUR} FROM {VALID_FEED})
LEFT JOIN ({HOURLY_VALUES_OF_HISTORY}) USING (hour_of_day, day_of_week)
"""

STORE_FEATURE_AS_OF = f"""
SELECT pickup_datetime, hour_of_day, day_of_week, count(*) OVER earlier AS earlier_trips,
       avg(tip_amount::DOUBLE) OVER earlier AS earlier_avg_tip
FROM (SELECT *, {WEEKLY_HOUR} FROM trips)
WINDOW earlier AS (PARTITION BY hour_of_day, day_of_week ORDER BY epoch(pickup_datetime)::BIGINT
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LATE_TRIP_BACKFILL = f"""
WITH windowed AS (
    SELECT pickup_datetime, min(added) OVER (PARTITION BY pickup_datetime) AS is_new,
           count(*) OVER w AS window_trips, (sum(added) OVER w)::BIGINT AS added_trips,
           avg(tip_amount::DOUBLE) OVER w AS mean_tip
    FROM {_HISTORY_AND_FEED} WINDOW w AS {trailing_window(10800)})
SELECT DISTINCT ON (pickup_datetime) * EXCLUDE (mean_tip), {rounded("mean_tip", 3)} AS rolling_avg_tip_3h
FROM windowed WHERE added_trips > 0
"""
