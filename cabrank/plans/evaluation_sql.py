"""DuckDB reference queries for the jobs in ``evaluation``."""

from cabrank.plans.scoring_sql import HALF_YEAR_PREDICTIONS
from cabrank.plans.shared_sql import (
    DISTINCT_ZONES,
    LEAF_VALUE,
    MONTH,
    TRIP_KEY,
    generous_tip_label,
    build_auc_query,
    rounded,
    build_scoring_query,
)


def _join_actuals(predictions: str = "prediction_log") -> str:
    return f"""(
    SELECT p.* EXCLUDE (pickup_datetime), t.* EXCLUDE (trip_id), tip_probability AS score
    FROM {predictions} p
    JOIN (SELECT {TRIP_KEY} AS trip_id, pickup_datetime, {MONTH} AS pickup_month, pickup_zone_id,
                 {generous_tip_label()} AS actual, 0 AS everything
          FROM trips WHERE fare_amount > 0) t USING (trip_id))"""


_CALIBRATION_COLUMNS = f"""round_even(tip_probability::DOUBLE::DECIMAL(9, 4), 1)::DECIMAL(2, 1)::DOUBLE AS prob_bucket,
    count(*) AS trips, {rounded("avg(actual)", 3)} AS actual_positive_rate"""

PREDICTION_LATEST = """
SELECT DISTINCT ON (trip_id) *, count(*) OVER (PARTITION BY trip_id) AS log_rows
FROM prediction_log ORDER BY predicted_at DESC, tip_probability DESC, pickup_datetime DESC
"""

PREDICTION_SUMMARY = f"""
SELECT count(*) AS total, {rounded("avg(tip_probability::DOUBLE)", 3)} AS avg_prob,
       count(*) FILTER (tip_probability > 0.5) AS predicted_positive,
       {rounded("avg((tip_probability > 0.5)::INT)", 3)} AS positive_rate
FROM prediction_log
"""

PREDICTION_ACTUALS = f"SELECT trip_id, pickup_datetime, tip_probability, predicted_at, actual FROM {_join_actuals()}"

CALIBRATION = f"SELECT {_CALIBRATION_COLUMNS} FROM {_join_actuals()} GROUP BY 1"

CALIBRATION_BY_BOROUGH = f"""
SELECT borough, {_CALIBRATION_COLUMNS} FROM {_join_actuals()} LEFT JOIN {DISTINCT_ZONES} ON zone_id = pickup_zone_id GROUP BY 1, 2
"""

SCORE_AND_CALIBRATE = f"SELECT {_CALIBRATION_COLUMNS} FROM {_join_actuals(f'({HALF_YEAR_PREDICTIONS})')} GROUP BY 1"

ACCURACY = f"""
SELECT count(*) FILTER (score > 0.5 AND actual = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND actual = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND actual = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND actual = 1) AS false_negatives,
       avg(((score > 0.5) = (actual = 1))::INT) AS accuracy
FROM {_join_actuals()}
"""

ROC_AUC = f"""
SELECT count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (SELECT roc_auc FROM {build_auc_query(_join_actuals(), "everything")}) AS roc_auc
FROM {_join_actuals()}
"""

MONTHLY_MODEL_QUALITY = f"""
SELECT pickup_month, count(*) AS pairs, avg(score::DOUBLE) AS avg_prob, avg(actual) AS positive_share,
       avg(((score > 0.5) = (actual = 1))::INT) AS accuracy, any_value(roc_auc) AS roc_auc
FROM {_join_actuals()} JOIN {build_auc_query(_join_actuals(), "pickup_month")} USING (pickup_month) GROUP BY 1
"""

MODEL_COMPARE = f"""
WITH cases AS MATERIALIZED (
    SELECT model_name, log_odds AS score, {generous_tip_label()} AS actual
    FROM {build_scoring_query("pickup_datetime > '2015-05-01' AND fare_amount > 0", "true")})
SELECT model_name, count(score) AS trips, count(*) FILTER (score > 0) AS predicted_positive,
       avg(((score > 0) = (actual = 1))::INT) AS accuracy, any_value(roc_auc) AS roc_auc
FROM (SELECT DISTINCT model_name FROM model_trees)
LEFT JOIN cases USING (model_name) LEFT JOIN {build_auc_query("cases", "model_name")} USING (model_name) GROUP BY 1
"""

MODEL_ROUNDTRIP = f"""
SELECT model_name, trees, leaves, probe_log_odds, coalesce(scored, 0) AS scored, mean_probability
FROM (SELECT model_name, count(*)::INT AS trees, sum(len(leaf_values))::BIGINT AS leaves,
             sum({LEAF_VALUE}) AS probe_log_odds
      FROM model_trees, (SELECT [1, 1, 0, 2.5, 1, 10]::FLOAT[] AS x) GROUP BY 1)
LEFT JOIN (SELECT model_name, count(*) AS scored, avg(probability) AS mean_probability
           FROM {build_scoring_query("fare_amount > 0", "true")} GROUP BY 1) USING (model_name)
"""

EXACT_AUC_OF_HISTORY = f"""
WITH cases AS MATERIALIZED (
    SELECT model_name, probability AS score, {generous_tip_label()} AS actual FROM {build_scoring_query("fare_amount > 0")})
SELECT count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (SELECT roc_auc FROM {build_auc_query("cases", "model_name")}) AS roc_auc
FROM cases
"""
