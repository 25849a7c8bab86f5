"""DuckDB reference queries for the jobs in ``reports``."""

from cabrank.plans.shared_sql import generous_tip_label

WAREHOUSE_SQL_REPORT = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(actual) AS trips, count(*) FILTER (fare_amount > 0) AS paid_trips,
       avg(actual) FILTER (fare_amount > 0) AS positive_share, count(tip_probability) AS predictions,
       avg(tip_probability::DOUBLE) AS avg_prob, count(*) FILTER (tip_probability > 0.5) AS predicted_positive
FROM (SELECT *, {generous_tip_label()} AS actual FROM trips UNION ALL BY NAME SELECT * FROM prediction_log)
WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-03-01'
GROUP BY ALL
"""
