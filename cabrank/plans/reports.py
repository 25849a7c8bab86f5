"""SQL reports over warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabrank import sql
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.warehouse import HISTORY, Warehouse

OUTCOMES_VS_PREDICTIONS_SQL = """
WITH driven AS (
    SELECT to_date(pickup_datetime) AS pickup_date, count(*) AS trips, count_if(fare_amount > 0) AS paid_trips,
           count_if(fare_amount > 0 AND try_divide(double(tip_amount), double(fare_amount)) > 0.2D) AS generous
    FROM trips
    WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-03-01'
    GROUP BY 1
), predicted AS (
    SELECT to_date(pickup_datetime) AS pickup_date, count(*) AS predictions, avg(tip_probability) AS avg_prob,
           count_if(tip_probability > 0.5) AS predicted_positive
    FROM predictions
    WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-03-01'
    GROUP BY 1
)
SELECT pickup_date, zeroifnull(trips) AS trips, zeroifnull(paid_trips) AS paid_trips,
       try_divide(generous, paid_trips) AS positive_share, zeroifnull(predictions) AS predictions, avg_prob,
       zeroifnull(predicted_positive) AS predicted_positive
FROM driven FULL JOIN predicted USING (pickup_date)
"""


def warehouse_sql_report(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    statement: str = OUTCOMES_VS_PREDICTIONS_SQL,
) -> DataFrame:
    """Write the trips and prediction log partitioned by month, then compare daily outcomes with predictions.

    Partition pruning applies even though the statement filters only on ``pickup_datetime``.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.trips.append(read_input(spark, data_dir, "trips"), HISTORY)
    warehouse.predictions.append(read_input(spark, data_dir, "prediction_log"), HISTORY)
    return sql.query(warehouse, statement)
