"""Jobs that score trips with a stored model and maintain the prediction table.

``model`` is the name of a model in the ``model_trees`` input or in the registry at ``models_dir``. Features
derived from the trip history or the zones are recomputed the same way as during training.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, to_date

from cabrank.functions.numbers import round_half_even
from cabrank.functions.times import Period
from cabrank.functions.trips import PICKUP_COLUMN, is_generous_tip, is_paid, trip_key
from cabrank.operators import predictions
from cabrank.operators.ensemble import Ensemble, register_sql_function
from cabrank.operators.extra_features import with_extra_features
from cabrank.operators.skew import with_bloom_filter_flag, top_k_per_key
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.models import TIP_CLASSIFIER, read_model, read_models
from cabrank.sources.schemas import PREDICTIONS
from cabrank.sources.tables import Table
from cabrank.sources.warehouse import HISTORY, Warehouse

SCORING_PERIOD = Period(datetime(2015, 1, 1), datetime(2015, 6, 30))
REPORT_PERIOD = Period(datetime(2015, 1, 15))
REPORT_DAY = Period(datetime(2015, 1, 15), datetime(2015, 1, 16))

SCORE_COLUMNS = ("trip_id", PICKUP_COLUMN, "tip_probability")

_REPORT_COLUMNS = (
    PICKUP_COLUMN,
    "distance",
    "fare",
    "tip",
    "tip_probability",
    "actual",
)
_TIE_BREAKERS = (PICKUP_COLUMN, "trip_distance", "fare_amount", "tip_amount")

_MODEL_COMPARISON_SQL = """
SELECT pickup_datetime, trip_distance, passenger_count, fare_amount,
       model_log_odds('tip_classifier', hour, day, weekend, trip_distance, passenger_count, fare_amount)
           AS log_odds,
       model_log_odds('tip_baseline', hour, day, weekend, trip_distance, passenger_count, fare_amount)
           AS baseline_log_odds
FROM (SELECT *, hour(pickup_datetime) AS hour, weekday(pickup_datetime) + 1 AS day,
             if(weekday(pickup_datetime) >= 5, 1, 0) AS weekend
      FROM {trips})
"""


def trips_for(
    spark: SparkSession,
    data_dir: InputSource,
    model: Ensemble,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return all trips, or ``history`` if provided, with the extra features the model requires."""
    trips = history or read_input(spark, data_dir, "trips")
    return with_extra_features(
        trips, model.preparation, lambda: read_input(spark, data_dir, "zones")
    )


def _score_paid_trips(trips: DataFrame, period: Period, model: Ensemble) -> DataFrame:
    report_exprs = {
        "distance": round_half_even("trip_distance", 1),
        "fare": round_half_even("fare_amount", 2),
        "tip": round_half_even("tip_amount", 2),
        "tip_probability": round_half_even("tip_probability", 3),
        "actual": is_generous_tip(),
    }
    paid_trips = trips.filter(period.contains(PICKUP_COLUMN) & is_paid())
    return predictions.with_tip_probability(paid_trips, model).withColumns(report_exprs)


def score_rows(
    spark: SparkSession,
    data_dir: InputSource,
    period: Period = REPORT_PERIOD,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each paid trip in ``period`` with its predicted probability of a generous tip and the actual label."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    return _score_paid_trips(
        trips_for(spark, data_dir, ensemble), period, ensemble
    ).select(*_REPORT_COLUMNS)


def score_top_k(
    spark: SparkSession,
    data_dir: InputSource,
    period: Period = REPORT_DAY,
    k: int = 10,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the top ``k`` paid trips in ``period`` by predicted probability of a generous tip."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    sort_order = [desc("tip_probability"), *_TIE_BREAKERS]
    top_trips = (
        _score_paid_trips(trips_for(spark, data_dir, ensemble), period, ensemble)
        .orderBy(sort_order)
        .limit(k)
    )
    return top_trips.select(
        row_number().over(Window.orderBy(sort_order)).alias("rank"), *_REPORT_COLUMNS
    )


def daily_top_trips(
    spark: SparkSession,
    data_dir: InputSource,
    k: int = 10,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the ``k`` highest-scoring paid trips for each day."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    trips = trips_for(spark, data_dir, ensemble).withColumn(
        "pickup_date", to_date(PICKUP_COLUMN)
    )
    scored_trips = _score_paid_trips(trips, Period(), ensemble)
    top_trips = top_k_per_key(
        scored_trips, ["pickup_date"], [desc("tip_probability"), *_TIE_BREAKERS], k
    )
    return top_trips.select("pickup_date", "rank", *_REPORT_COLUMNS)


def score_sql_function(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Register the SQL scoring function and score every trip with the classifier and baseline in one query."""
    register_sql_function(
        spark, read_models(spark, data_dir, TIP_CLASSIFIER, "tip_baseline")
    )
    return spark.sql(_MODEL_COMPARISON_SQL, trips=read_input(spark, data_dir, "trips"))


def batch_score_write(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    period: Period = SCORING_PERIOD,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the paid trips in ``period`` and append them to the prediction table with a write timestamp."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    table = Warehouse(spark, output_dir).predictions
    table.append(
        predictions.predict(
            trips_for(spark, data_dir, ensemble).filter(period.contains(PICKUP_COLUMN)),
            ensemble,
        )
    )
    return table.read().select(*PREDICTIONS)


def _load_prediction_table(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None
) -> Table:
    table = Warehouse(spark, output_dir).predictions
    table.append(read_input(spark, data_dir, "prediction_log"), HISTORY)
    return table


def score_missing_trips(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Backfill predictions for unscored paid trips and return the appended rows."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    table = _load_prediction_table(spark, data_dir, output_dir)
    unscored_trips = predictions.find_unscored_trips(
        trips_for(spark, data_dir, ensemble), table.read()
    )
    return table.append(predictions.predict(unscored_trips, ensemble)).select(
        *SCORE_COLUMNS
    )


def rescore_month(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    month: int = 201503,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Rescore one month and overwrite its prediction partition, leaving other partitions untouched."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    table = _load_prediction_table(spark, data_dir, output_dir)
    trips = trips_for(spark, data_dir, ensemble).filter(
        Period.of_month(month).contains(PICKUP_COLUMN)
    )
    table.replace(predictions.predict(trips, ensemble), partitions=[month])
    return table.read().select(*SCORE_COLUMNS)


def trip_key_repeats(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find duplicate trip keys, which cause row fan-out in joins with predictions."""
    trips = read_input(spark, data_dir, "trips").withColumn("trip_id", trip_key())
    # Count the keys alone first, so full rows are shuffled only for candidate duplicates.
    duplicate_keys = trips.groupBy("trip_id").count().filter("count > 1")
    candidates = with_bloom_filter_flag(
        trips, duplicate_keys, ["trip_id"], "likely"
    ).filter("likely")
    by_key = candidates.groupBy(trips.columns).count().groupBy("trip_id")
    key_stats = by_key.agg(
        F.min(PICKUP_COLUMN).alias("first_pickup"),
        F.sum("count").alias("trips"),
        count("*").alias("distinct_rows"),
    )
    return key_stats.filter("trips > 1")
