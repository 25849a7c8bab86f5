"""The end-to-end workflow: five stages that share data only through the warehouse.

Each stage records its result on completion, and a restart skips completed stages. An interrupted
stage is safe to rerun: each of its writes is either an overwrite or an idempotent append.

``warehouse_refresh`` is the incremental counterpart. It keeps features and predictions for all stored
trips up to date, at a cost that scales with the new trips.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cabrank.functions.numbers import round_half_even
from cabrank.functions.trips import is_paid, trip_key
from cabrank.operators import metrics, predictions
from cabrank.operators.boosting import BoostingOptions
from cabrank.operators.embedding import Encoder, WordHashEncoder
from cabrank.operators.extra_features import make_batch_preprocessor
from cabrank.operators.skew import join_dimension
from cabrank.plans.features import FEATURE_PERIOD, build_feature_table
from cabrank.plans.scoring import SCORING_PERIOD
from cabrank.plans.training import TRAINING_PERIOD, held_out_report, train_and_register
from cabrank.sources.files import VersionedDocument, materialize
from cabrank.sources.inputs import InputSource, create_local_df, read_input
from cabrank.sources.models import TIP_CLASSIFIER, read_model
from cabrank.sources.monthly import (
    find_adjacent_days,
    collect_pickup_days,
    month_of,
    collect_pickup_months,
    pickup_day_filter,
    read_period,
)
from cabrank.sources.schemas import FEATURES
from cabrank.sources.tables import SourceBatches
from cabrank.sources.warehouse import HISTORY, Warehouse

log = logging.getLogger(__name__)

# The stages in execution order, each mapped to its upstream dependencies.
STAGES = {
    "load": (),
    "features": ("load",),
    "embed": ("load",),
    "train": ("load",),
    "score": ("train",),
}

# The source name under which a downstream table tracks what it has consumed from the trip table.
_TRIP_TABLE = "trip_table"


class Workflow:
    """A resumable workflow. Each stage is a method that returns its ``row_count`` and any other metrics."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: InputSource,
        encoder: Encoder = WordHashEncoder(),
        options: BoostingOptions = BoostingOptions(),
    ):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.encoder = encoder
        self.options = options
        self._progress = VersionedDocument(
            warehouse.spark, f"{warehouse.path}/workflow"
        )

    def results(self) -> dict[str, dict]:
        """Return the recorded result of each completed stage."""
        return self._progress.read()

    def run(self, only_stage: str | None = None) -> dict[str, dict]:
        """Run all unfinished stages, or only the named one."""
        if only_stage is not None and only_stage not in STAGES:
            raise ValueError(
                f"unknown stage {only_stage!r}; the stages are {list(STAGES)}"
            )
        results = self.results()
        for stage in [only_stage] if only_stage else STAGES:
            if stage in results:
                log.info("skipping finished stage %s", stage)
                continue
            if missing_deps := [dep for dep in STAGES[stage] if dep not in results]:
                raise RuntimeError(
                    f"stage {stage} needs {missing_deps} to finish first"
                )
            results[stage] = getattr(self, stage)()
            self._progress.write(results)
            log.info("finished stage %s: %s", stage, results[stage])
        return results

    def _input(self, name: str) -> DataFrame:
        return read_input(self.warehouse.spark, self.data_dir, name)

    def load(self) -> dict:
        self.warehouse.create_tables()
        self.warehouse.trips.append(self._input("trips"), HISTORY)
        self.warehouse.load_feed(self._input("trip_feed"))
        self.warehouse.zones.replace(self._input("zones"))
        return {"row_count": self.warehouse.trips.read().count()}

    def features(self) -> dict:
        self.warehouse.features.replace(
            build_feature_table(read_period(self.warehouse.trips, FEATURE_PERIOD))
        )
        return {"row_count": self.warehouse.features.read().count()}

    def embed(self) -> dict:
        self.warehouse.zones.embed(self.encoder)
        return {"row_count": self.warehouse.zones.read().count()}

    def train(self) -> dict:
        registry = self.warehouse.models
        training = train_and_register(
            read_period(self.warehouse.trips, TRAINING_PERIOD), registry, self.options
        )
        report = held_out_report(training, registry.load(TIP_CLASSIFIER)).first()
        row_count = training.train_rows + training.test_rows
        return {
            "row_count": row_count,
            "metric": report.roc_auc,
            "accuracy": report.accuracy,
        }

    def score(self) -> dict:
        trips = self.warehouse.trips
        table = self.warehouse.predictions
        model = self.warehouse.models.load(TIP_CLASSIFIER)
        table.append(
            predictions.predict(read_period(trips, SCORING_PERIOD), model),
            SourceBatches("workflow"),
        )
        predictions_df = table.read()
        row_count, mean_probability = predictions_df.agg(
            count("*"), avg("tip_probability")
        ).first()
        buckets = sorted(
            metrics.calibration(
                predictions.count_prediction_outcomes(predictions_df, trips.read())
            ).collect()
        )
        return {
            "row_count": row_count,
            "metric": mean_probability,
            "summary": predictions.summarize_predictions(predictions_df)
            .first()
            .asDict(),
            "calibration": [bucket.asDict() for bucket in buckets],
        }


def full_run(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Load, derive features, embed, train and score, resuming where an earlier run in ``output_dir`` stopped.

    ``metric`` is the held-out AUC for the training stage and the mean probability for the scoring stage.
    """
    results = Workflow(Warehouse(spark, output_dir), data_dir).run(stage)
    rows = [
        (name, result["row_count"], result.get("metric"))
        for name, result in results.items()
    ]
    return create_local_df(
        spark, rows, {"stage": "string", "row_count": "bigint", "metric": "double"}
    )


def refresh_features(warehouse: Warehouse) -> None:
    """Incrementally update the features from the trip table, rewriting only the month partitions that change.

    Windows span less than a day and lags look back one trip. New trips can therefore affect their own days
    and the next day with data, and recomputing each of those requires the previous day with data.
    """
    features = warehouse.features
    if not (increment := features.news_from(warehouse.trips, _TRIP_TABLE)):
        return
    new_trips, batches = increment
    new_days = set(
        collect_pickup_days(
            new_trips.filter(is_paid(round_half_even("fare_amount", 2)))
        )
    )
    previous_days, next_days = find_adjacent_days(features, new_days)
    days = new_days | next_days
    trips = warehouse.trips.read(set(map(month_of, days | previous_days))).filter(
        pickup_day_filter(days | previous_days)
    )
    recomputed_df = materialize(
        features.layout.conform(build_feature_table(trips)).filter(
            pickup_day_filter(days)
        )
    )
    existing_df = features.read(set(map(month_of, days))).filter(
        pickup_day_filter(days)
    )

    months = set(map(month_of, new_days))
    in_other_month = ~col("pickup_month").isin(months)
    months.update(
        collect_pickup_months(
            recomputed_df.filter(in_other_month).exceptAll(
                existing_df.filter(in_other_month)
            )
        )
    )
    changed_df = recomputed_df.filter(col("pickup_month").isin(months))
    features.rewrite(
        lambda df: df.filter(~pickup_day_filter(days)).unionByName(changed_df),
        months,
        batches,
    )


def refresh_predictions(warehouse: Warehouse, model: str = TIP_CLASSIFIER) -> None:
    """Score the trips added since the last refresh with a registered model. Existing predictions are unchanged."""
    if increment := warehouse.predictions.news_from(warehouse.trips, _TRIP_TABLE):
        new_trips, batches = increment
        ensemble = warehouse.models.load(model)
        preprocessed_df = make_batch_preprocessor(
            ensemble.preparation, warehouse.zones.read
        )(new_trips)
        warehouse.predictions.append(
            predictions.predict(preprocessed_df, ensemble), batches
        )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    model: str = TIP_CLASSIFIER,
) -> DataFrame:
    """Load new and late-arriving trips into a warehouse, then incrementally update its features and predictions.

    The first run backfills the warehouse from historical trips and registers the model. Returns the feature
    table joined with the prediction count and maximum tip probability for each trip key.
    """
    warehouse = Warehouse(spark, output_dir)
    if model not in warehouse.models.names():
        warehouse.models.save(model, read_model(spark, data_dir, model))

    def refresh_derived_tables() -> None:
        refresh_features(warehouse)
        refresh_predictions(warehouse, model)

    warehouse.insert_trips(read_input(spark, data_dir, "trips"), HISTORY)
    refresh_derived_tables()
    warehouse.load_feed(read_input(spark, data_dir, "trip_feed"))
    refresh_derived_tables()

    agg_exprs = count("*").alias("predictions"), F.max("tip_probability").alias(
        "tip_probability"
    )
    scores = warehouse.predictions.read().groupBy("trip_id").agg(*agg_exprs)
    features_df = warehouse.features.read().withColumn("trip_id", trip_key())
    return join_dimension(features_df, scores, ["trip_id"], in_file_order=True).select(
        *FEATURES, *scores.columns
    )
