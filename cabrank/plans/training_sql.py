"""DuckDB reference queries for the jobs in ``training``."""

from cabrank.plans.shared_sql import (
    FEATURE_LIST,
    LEAF_VALUE,
    WEEKEND,
    generous_tip_label,
    build_auc_query,
    rounded,
)

_FARE = rounded("trips.fare_amount", 2)

TRAINING_SET = f"""
SELECT hour(pickup_datetime)::FLOAT AS hour_of_day, isodow(pickup_datetime)::FLOAT AS day_of_week,
       {WEEKEND}::FLOAT AS is_weekend, {rounded("trip_distance", 2)}::FLOAT AS trip_distance,
       passenger_count::FLOAT AS passenger_count, {_FARE}::FLOAT AS fare_amount, {generous_tip_label(_FARE)} AS target
FROM trips WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-05-01' AND {_FARE} > 0 AND {_FARE} < 200
"""

CLASS_BALANCE = f"""
SELECT count(*) AS row_count, count(*) FILTER (target = 1) AS positives, avg(target) AS positive_share
FROM ({TRAINING_SET})
"""

EARLY_STOPPING = f"""
WITH RECURSIVE staged AS (
    SELECT 0 AS tree_no, {FEATURE_LIST} AS x, {generous_tip_label()} AS actual, 0e0 AS score
    FROM trips WHERE pickup_datetime > '2015-05-01' AND fare_amount > 0
    UNION ALL
    SELECT t.tree_no, x, actual, score + {LEAF_VALUE}
    FROM staged s JOIN model_trees t ON t.tree_no = s.tree_no + 1 AND model_name = 'tip_classifier'),
judged AS (
    SELECT *, roc_auc > coalesce(max(roc_auc) OVER (
                  ORDER BY tree_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS improves
    FROM {build_auc_query("staged", "tree_no")} WHERE tree_no > 0 AND roc_auc IS NOT NULL),
tracked AS (SELECT *, max(tree_no) FILTER (improves) OVER (ORDER BY tree_no) AS best FROM judged),
kept AS (
    SELECT * FROM tracked
    WHERE tree_no <= coalesce((SELECT min(tree_no) FROM tracked WHERE tree_no - best >= 20), tree_no))
SELECT tree_no AS round_no, roc_auc, (tree_no = max(best) OVER ())::INT AS is_best FROM kept
"""
