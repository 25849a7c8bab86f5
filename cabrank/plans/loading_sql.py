"""DuckDB reference queries for the jobs in ``loading``."""

from cabrank.plans.shared_sql import MONTH, VALID_FEED, VALIDATION_STATUS

TRIP_LOAD = f"SELECT * EXCLUDE (batch_no), {MONTH} AS pickup_month FROM {VALID_FEED}"

TRIP_LOAD_RESUME = f"""
SELECT batch_no, {MONTH} AS pickup_month, count(*) AS row_count, sum(tip_amount::DOUBLE) AS tip_sum
FROM {VALID_FEED} GROUP BY ALL
"""

TRIP_FEED_VALIDATION = f"""
SELECT batch_no, {VALIDATION_STATUS} AS verdict, count(*) AS row_count FROM trip_feed GROUP BY ALL
"""

TRIP_MERGE_NEW = f"""
WITH added AS (SELECT * EXCLUDE (batch_no) FROM {VALID_FEED} EXCEPT SELECT * FROM trips)
SELECT {MONTH} AS pickup_month, count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
FROM (SELECT pickup_datetime, false AS is_added FROM trips UNION ALL SELECT pickup_datetime, true FROM added)
GROUP BY ALL
"""

MONTH_PARTITIONED_WRITE = f"""
SELECT {MONTH} AS pickup_month, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, sum(fare_amount::DOUBLE) AS fare_sum
FROM trips GROUP BY ALL
"""

TIME_RANGE_SCAN = """
WITH t AS (SELECT pickup_datetime, trip_distance, fare_amount, tip_amount FROM trips)
SELECT 'open' AS range_name, * FROM t WHERE pickup_datetime >= '2015-01-15'
UNION ALL SELECT 'half_open', * FROM t WHERE pickup_datetime >= '2015-01-01' AND pickup_datetime < '2015-01-02'
UNION ALL SELECT 'closed', * FROM t WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-03-01'
"""
