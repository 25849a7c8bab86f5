"""DuckDB reference queries for the jobs in ``workflow`` that can be expressed in SQL."""

from cabrank.plans.features_sql import features_of
from cabrank.plans.scoring_sql import build_predictions_query
from cabrank.plans.shared_sql import TRIP_KEY, VALID_FEED

# In the inner query, the ``trips`` CTE shadows the table with the union of historical trips and valid feed rows.
WAREHOUSE_REFRESH = f"""
WITH loaded AS (FROM trips UNION ALL BY NAME FROM {VALID_FEED})
FROM (
    WITH trips AS (FROM loaded),
    scores AS (
        SELECT trip_id, count(*) AS predictions, max(tip_probability) AS tip_probability
        FROM ({build_predictions_query("true")}) GROUP BY ALL)
    SELECT * FROM (SELECT *, {TRIP_KEY} AS trip_id FROM ({features_of("trips")})) JOIN scores USING (trip_id))
"""
