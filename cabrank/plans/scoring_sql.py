"""DuckDB reference queries for the jobs in ``scoring``."""

from cabrank.plans.shared_sql import (
    MONTH,
    TRIP_KEY,
    generous_tip_label,
    rounded,
    build_scoring_query,
)

_REPORT_COLUMNS = f"""pickup_datetime, {rounded("trip_distance", 1)} AS distance, {rounded("fare_amount", 2)} AS fare,
    {rounded("tip_amount", 2)} AS tip, {rounded("probability", 3)} AS tip_probability, {generous_tip_label()} AS actual"""
_ORDER_BY_SCORE_DESC = f"""ORDER BY {rounded("probability", 3)} DESC, pickup_datetime, trip_distance NULLS FIRST,
    fare_amount, tip_amount NULLS FIRST"""


def build_predictions_query(trip_filter: str) -> str:
    """Build a query for the prediction rows of paid trips matching ``trip_filter``, without the write timestamp."""
    return f"""
    SELECT {TRIP_KEY} AS trip_id, pickup_datetime, {rounded("probability", 4)}::FLOAT AS tip_probability
    FROM {build_scoring_query(f"fare_amount > 0 AND {trip_filter}")}"""


SCORE_ROWS = f"""SELECT {_REPORT_COLUMNS} FROM {build_scoring_query("pickup_datetime >= '2015-01-15' AND fare_amount > 0")}"""

SCORE_TOP_K = f"""
SELECT (row_number() OVER ({_ORDER_BY_SCORE_DESC}))::INT AS rank, {_REPORT_COLUMNS}
FROM {build_scoring_query("pickup_datetime BETWEEN '2015-01-15' AND '2015-01-16' AND fare_amount > 0")} QUALIFY rank <= 10
"""

DAILY_TOP_TRIPS = f"""
SELECT pickup_datetime::DATE AS pickup_date,
       (row_number() OVER (PARTITION BY pickup_date {_ORDER_BY_SCORE_DESC}))::INT AS rank, {_REPORT_COLUMNS}
FROM {build_scoring_query("fare_amount > 0")} QUALIFY rank <= 10
"""

SCORE_SQL_FUNCTION = f"""
SELECT pickup_datetime, trip_distance, passenger_count, fare_amount, log_odds, baseline_log_odds
FROM {build_scoring_query("true")}
JOIN (SELECT DISTINCT x, log_odds AS baseline_log_odds FROM {build_scoring_query("true", "model_name = 'tip_baseline'")})
USING (x)
"""

HALF_YEAR_PREDICTIONS = build_predictions_query(
    "pickup_datetime BETWEEN '2015-01-01' AND '2015-06-30'"
)

SCORE_MISSING_TRIPS = build_predictions_query(
    f"{TRIP_KEY} NOT IN (SELECT trip_id FROM prediction_log)"
)

RESCORE_MONTH = f"""
SELECT trip_id, pickup_datetime, tip_probability FROM prediction_log WHERE {MONTH} <> 201503
UNION ALL {build_predictions_query(f"{MONTH} = 201503")}
"""

TRIP_KEY_REPEATS = f"""
SELECT {TRIP_KEY} AS trip_id, min(pickup_datetime) AS first_pickup, count(*) AS trips,
       count(DISTINCT whole_row) AS distinct_rows
FROM trips whole_row GROUP BY 1 HAVING count(*) > 1
"""
