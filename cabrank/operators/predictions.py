"""Score trips and join stored predictions to actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, try_divide

from cabrank.functions.numbers import round_half_even, sigmoid
from cabrank.functions.trips import (
    PICKUP_COLUMN,
    is_generous_tip,
    is_paid,
    trip_features,
    trip_key,
)
from cabrank.operators.borders import get_model_borders, group_by_borders, with_log_odds
from cabrank.operators.ensemble import Ensemble
from cabrank.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    PROBABILITY_DECIMALS,
    DECISION_THRESHOLD,
    class_counts,
)
from cabrank.operators.skew import join_dimension, join_many_to_many


def with_tip_probability(trips: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``tip_probability``, each trip's predicted probability of a generous tip.

    The six standard features are computed with the model's preprocessing settings. Any other features
    must already exist as columns.
    """
    standard_features = trip_features(model.preparation.get("decimals"))
    features = [standard_features.get(name, col(name)) for name in model.features]
    scored = with_log_odds(trips, model, features, "_log_odds")
    return scored.withColumn("tip_probability", sigmoid("_log_odds")).drop("_log_odds")


def predict(trips: DataFrame, model: Ensemble) -> DataFrame:
    """Return a prediction table row for every paid trip, reusing ``trip_id`` if the column exists."""
    key = col("trip_id") if "trip_id" in trips.columns else trip_key()
    probability = (
        round_half_even("tip_probability", PROBABILITY_DECIMALS)
        .cast("float")
        .alias("tip_probability")
    )
    return with_tip_probability(trips.filter(is_paid()), model).select(
        key.alias("trip_id"), PICKUP_COLUMN, probability
    )


def count_classes_by_borders(trips: DataFrame, *models: Ensemble) -> DataFrame:
    """Compute class counts for paid trips, grouped as coarsely as the models' split borders allow."""
    rounding_settings = {model.preparation.get("decimals") for model in models}
    if len(rounding_settings) > 1:
        raise ValueError(
            "models that prepare their features differently cannot share groups"
        )
    features = trip_features(*rounding_settings)
    examples = trips.filter(is_paid()).withColumns(
        {"actual": is_generous_tip(), **features}
    )
    return group_by_borders(
        examples, get_model_borders(*models), *class_counts("actual")
    )


def outcomes(trips: DataFrame) -> DataFrame:
    """Return the paid trips with their key, ``trip_id``, and their label, ``actual``."""
    return trips.filter(is_paid()).withColumns(
        {"trip_id": trip_key(), "actual": is_generous_tip()}
    )


def find_unscored_trips(trips: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the paid trips whose ``trip_id`` has no prediction."""
    return join_dimension(
        outcomes(trips),
        predictions.select("trip_id").distinct(),
        ["trip_id"],
        "left_anti",
    )


def join_predictions_to_trips(
    predictions: DataFrame, trips: DataFrame, in_file_order: bool = False
) -> DataFrame:
    """Join predictions to paid trips on ``trip_id``, returning one row per matching pair."""
    prediction_log = predictions.select("trip_id", "tip_probability", "predicted_at")
    return join_many_to_many(
        outcomes(trips).select("trip_id", PICKUP_COLUMN, "actual"),
        prediction_log,
        ["trip_id"],
        in_file_order,
    )


def count_outcomes(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts for paid trips, grouped by ``trip_id`` and the ``by`` columns."""
    return outcomes(trips).groupBy("trip_id", *by).agg(*class_counts("actual"))


def count_prediction_outcomes(
    predictions: DataFrame, trips: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the pairs ``join_predictions_to_trips`` would return per class, score and the trips' ``by`` columns."""
    return join_outcome_counts(predictions, count_outcomes(trips, by), by)


def join_outcome_counts(
    predictions: DataFrame, outcome_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the result of ``count_prediction_outcomes`` from the output of ``count_outcomes``.

    Both sides are aggregated before the join and the counts are multiplied, so a key that is repeated
    a million times on each side still joins as a single row.
    """
    prediction_counts = predictions.groupBy(
        "trip_id", col("tip_probability").alias("score")
    ).count()
    pair_counts = (
        F.sum(col(name) * col("count")).alias(name) for name in CLASS_COUNT_COLUMNS
    )
    return (
        outcome_counts.join(prediction_counts, "trip_id")
        .groupBy(*by, "score")
        .agg(*pair_counts)
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction and the row count, ``log_rows``, for each ``trip_id``.

    Ties are broken by highest probability, then by latest pickup.
    """
    latest = F.max(struct("predicted_at", "tip_probability", PICKUP_COLUMN)).alias(
        "newest"
    )
    return (
        predictions.groupBy("trip_id")
        .agg(latest, count("*").alias("log_rows"))
        .select(
            "trip_id",
            f"newest.{PICKUP_COLUMN}",
            "newest.tip_probability",
            "newest.predicted_at",
            "log_rows",
        )
    )


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count, mean probability, and predicted positive count and rate."""
    positive_count = count_if(col("tip_probability") > DECISION_THRESHOLD)
    return predictions.agg(
        count("*").alias("total"),
        round_half_even(avg("tip_probability"), 3).alias("avg_prob"),
        positive_count.alias("predicted_positive"),
        round_half_even(try_divide(positive_count, count("*")), 3).alias(
            "positive_rate"
        ),
    )
