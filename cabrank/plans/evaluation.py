"""Jobs that summarise predictions and evaluate models against actual outcomes."""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit

from cabrank.functions.numbers import sigmoid
from cabrank.functions.times import year_month
from cabrank.functions.trips import PICKUP_COLUMN, is_paid
from cabrank.operators import metrics, predictions
from cabrank.operators.ensemble import Ensemble
from cabrank.operators.metrics import CLASS_COUNT_COLUMNS
from cabrank.operators.predictions import count_prediction_outcomes
from cabrank.operators.zones import with_zones
from cabrank.plans.scoring import batch_score_write, trips_for
from cabrank.plans.training import AFTER_TRAINING
from cabrank.sources.inputs import InputSource, create_local_df, read_input
from cabrank.sources.models import TIP_CLASSIFIER, read_model, read_models
from cabrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Features of a sample trip, scored as a sanity check that a model loaded correctly.
PROBE_FEATURES = (1, 1, 0, 2.5, 1, 10)


def _count_logged_outcomes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return count_prediction_outcomes(
        read_input(spark, data_dir, "prediction_log"),
        read_input(spark, data_dir, "trips"),
    )


def _count_outcomes_by_model(
    trips: DataFrame, models: Mapping[str, Ensemble]
) -> DataFrame:
    """Return class counts with each model's log-odds score, scanning the trips only once."""
    scores = create_map(
        *(
            expr
            for name, model in models.items()
            for expr in (lit(name), model.log_odds())
        )
    )
    class_counts = predictions.count_classes_by_borders(trips, *models.values())
    return class_counts.select(
        explode(scores).alias("model_name", "score"), *CLASS_COUNT_COLUMNS
    )


def prediction_latest(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the latest prediction for each trip key in the append-only prediction log."""
    return predictions.get_latest_predictions(
        read_input(spark, data_dir, "prediction_log")
    )


def prediction_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the prediction log's row count, mean probability and predicted positives."""
    return predictions.summarize_predictions(
        read_input(spark, data_dir, "prediction_log")
    )


def prediction_actuals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Join each logged prediction to the outcome of every paid trip with the same trip key."""
    prediction_log = read_input(spark, data_dir, "prediction_log")
    trips = read_input(spark, data_dir, "trips")
    joined = predictions.join_predictions_to_trips(
        prediction_log, trips, in_file_order=True
    )
    return joined.select(
        "trip_id", PICKUP_COLUMN, "tip_probability", "predicted_at", "actual"
    )


def calibration(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compare logged probabilities with observed outcomes, in buckets of width 0.1."""
    return metrics.calibration(_count_logged_outcomes(spark, data_dir)).orderBy(
        "prob_bucket"
    )


def calibration_by_borough(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the calibration of logged probabilities for each pickup borough."""
    paid_trips = read_input(spark, data_dir, "trips").filter(is_paid())
    trips = with_zones(paid_trips, read_input(spark, data_dir, "zones"), ["borough"])
    class_counts = count_prediction_outcomes(
        read_input(spark, data_dir, "prediction_log"), trips, ["pickup_borough"]
    )
    return metrics.calibration(class_counts, ["pickup_borough"]).withColumnRenamed(
        "pickup_borough", "borough"
    )


def accuracy(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the accuracy and confusion matrix of logged predictions."""
    return metrics.confusion_matrix(_count_logged_outcomes(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the exact area under the ROC curve of logged predictions."""
    return metrics.roc_auc(_count_logged_outcomes(spark, data_dir))


def monthly_model_quality(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the mean logged probability, observed positive rate, accuracy and AUC per pickup month."""
    trips = read_input(spark, data_dir, "trips").withColumn(
        "pickup_month", year_month(PICKUP_COLUMN)
    )
    class_counts = count_prediction_outcomes(
        read_input(spark, data_dir, "prediction_log"), trips, ["pickup_month"]
    )
    return metrics.quality_report(class_counts, ["pickup_month"]).selectExpr(
        "pickup_month",
        "cases AS pairs",
        "mean_score AS avg_prob",
        "positives / cases AS positive_share",
        "accuracy",
        "roc_auc",
    )


def score_and_calibrate(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Score six months of trips, write the predictions, log a summary and return their calibration."""
    stored_predictions = batch_score_write(spark, data_dir, output_dir)
    log.info(
        "stored predictions: %s",
        predictions.summarize_predictions(stored_predictions).first().asDict(),
    )
    return metrics.calibration(
        count_prediction_outcomes(
            stored_predictions, read_input(spark, data_dir, "trips")
        )
    ).orderBy("prob_bucket")


def roc_auc_approx(
    spark: SparkSession,
    data_dir: InputSource,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Approximate a stored model's AUC on all paid trips to within 0.002, without ranking the scores."""
    ensemble = read_model(spark, data_dir, model, models_dir)
    class_counts = predictions.count_classes_by_borders(
        trips_for(spark, data_dir, ensemble), ensemble
    )
    return metrics.approximate_roc_auc(
        class_counts.withColumn("score", sigmoid(ensemble.log_odds()))
    )


def model_compare(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the accuracy and AUC of every stored model on paid trips after the training period."""
    models = read_models(spark, data_dir)
    holdout_trips = read_input(spark, data_dir, "trips").filter(
        AFTER_TRAINING.contains(PICKUP_COLUMN)
    )
    # Add a zero-count row per model so that it appears in the report even when there are no trips.
    schema = {
        "model_name": "string",
        "score": "double",
        **dict.fromkeys(CLASS_COUNT_COLUMNS, "bigint"),
    }
    class_counts = _count_outcomes_by_model(holdout_trips, models).union(
        create_local_df(spark, [(name, 0.0, 0, 0) for name in models], schema)
    )
    return metrics.quality_report(
        class_counts, ["model_name"], threshold=0.0
    ).selectExpr(
        "model_name",
        "cases AS trips",
        "true_positives + false_positives AS predicted_positive",
        "accuracy",
        "roc_auc",
    )


def model_roundtrip(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Register every stored model, reload it by name, and report the reloaded model's size and scores."""
    registry = Warehouse(spark, output_dir).models
    reloaded_models = {}
    for name, model in read_models(spark, data_dir).items():
        registry.save(name, model)
        reloaded_models[name] = registry.load(name)
    model_stats = [
        (
            name,
            len(model.trees),
            sum(len(tree.leaves) for tree in model.trees),
            model.evaluate(np.c_[[*PROBE_FEATURES]])[0],
        )
        for name, model in reloaded_models.items()
    ]
    schema = {
        "model_name": "string",
        "trees": "int",
        "leaves": "bigint",
        "probe_log_odds": "double",
    }
    trip_count = col("positives") + col("negatives")
    by_model = _count_outcomes_by_model(
        read_input(spark, data_dir, "trips"), reloaded_models
    ).groupBy("model_name")
    score_stats = by_model.agg(
        F.sum(trip_count).alias("scored"),
        (F.sum(sigmoid("score") * trip_count) / F.sum(trip_count)).alias(
            "mean_probability"
        ),
    )
    return (
        create_local_df(spark, model_stats, schema)
        .join(score_stats, "model_name", "left")
        .fillna({"scored": 0})
    )
