"""DuckDB reference queries for the streaming jobs' final output. Jobs not listed here match their batch versions."""

from cabrank.plans.scoring_sql import build_predictions_query
from cabrank.plans.shared_sql import rounded, trailing_window

WINDOW_FEATURES = f"""
SELECT pickup_datetime, trip_distance, {rounded("mean_tip", 3)} AS rolling_avg_tip_3h,
       {rounded("previous", 2)} AS prev_trip_distance
FROM (SELECT *, avg(tip_amount::DOUBLE) OVER {trailing_window(10800)} AS mean_tip,
             lag(trip_distance, 1, 0) OVER (ORDER BY pickup_datetime, trip_distance NULLS FIRST) AS previous
      FROM trips)
"""

ALL_PREDICTIONS = build_predictions_query("true")
