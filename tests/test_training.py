from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit, nullif, when

from cabrank.functions.numbers import to_indicator, round_half_even
from cabrank.functions.times import Period
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators import extra_features, splitting
from cabrank.operators.boosting import BoostingOptions, train_classifier
from cabrank.operators.borders import compute_candidate_borders
from cabrank.operators.metrics import auc_by_tree
from cabrank.operators.shards import Shards
from cabrank.plans import training_sql
from cabrank.sources.inputs import read_input
from cabrank.streaming import jobs
from tests.draws import RandomStreams
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    run_duckdb_query,
    measured,
    collect_sorted_tuples,
    write_input,
)

FAST_BOOSTING_OPTIONS = BoostingOptions(
    max_trees=40, depth=3, learning_rate=0.3, patience=18
)


def make_synthetic_examples(spark, num_partitions):
    """Generate examples whose positive rate is high if exactly one of ``a`` and ``b`` is > 0, and highest if ``c`` is null."""
    rng = RandomStreams(1, "id")
    features = {
        "a": rng.integer("a", 4),
        "b": rng.normal("b"),
        "c": nullif(rng.integer("c", 8), lit(3)),
    }
    probability = (
        when(isnull("c"), 0.95)
        .when((col("a") > 0) != (col("b") > 0), 0.7)
        .otherwise(0.1)
    )
    examples = (
        spark.range(0, 6000, 1, num_partitions)
        .withColumns(features)
        .withColumn("chance", probability)
    )
    return examples.withColumn(
        "label", to_indicator(rng.uniform("label") < col("chance"))
    )


@pytest.fixture(scope="module")
def trained(spark):
    return train_classifier(
        make_synthetic_examples(spark, 2),
        ["a", "b", "c"],
        "label",
        FAST_BOOSTING_OPTIONS,
    )


def test_split_depends_on_seed_not_partitioning_or_value_range(spark):
    def get_test_ids(num_partitions, seed):
        df = spark.range(0, 5000, 1, num_partitions).selectExpr("id", "id % 2 AS label")
        return [
            row.id
            for row in splitting.compute_split_counts(df, "label", seed=seed)
            .where("test = 1")
            .collect()
        ]

    held_out_ids = set(get_test_ids(1, 42))
    assert held_out_ids == set(get_test_ids(5, 42)) != set(get_test_ids(5, 43))
    assert np.bincount(np.array([*held_out_ids]) // 1000) == pytest.approx(
        [200] * 5, abs=45
    )


def test_borders_use_distinct_values_or_quantiles_by_cardinality(spark):
    df = spark.range(1000).selectExpr(
        "float(id % 3) few", "float(id - 300) many", "float(NULL) none", "1 n"
    )
    borders = compute_candidate_borders(df, ["few", "many", "none"], "n", limit=4)
    assert borders["few"][1:] == [0, 1] and borders["none"][1:] == []
    assert borders["many"][1:] == pytest.approx([-50, 200, 450], abs=5)


def test_model_learns_interactions_and_missing_values(spark, trained):
    """The loss converges to that of the true probabilities. The returned model is truncated earlier, at its best AUC."""
    scored = (
        make_synthetic_examples(spark, 2)
        .withColumn("log_odds", trained.model.log_odds())
        .toPandas()
    )
    best_possible_loss = -np.log(
        np.where(scored["label"], scored["chance"], 1 - scored["chance"])
    ).mean()
    assert trained.train_losses[-1] == pytest.approx(best_possible_loss, abs=0.02)
    best_possible_auc = brute_force_auc(scored["chance"], scored["label"])
    assert (
        brute_force_auc(scored["log_odds"], scored["label"]) > best_possible_auc - 0.01
    )
    assert max(trained.test_areas) > 0.82


def test_learning_curves_are_exact_and_respect_early_stopping(spark, trained):
    best_num_trees = int(np.argmax(trained.test_areas)) + 1
    assert len(trained.model.trees) == best_num_trees
    assert len(trained.test_areas) == min(
        best_num_trees + FAST_BOOSTING_OPTIONS.patience, FAST_BOOSTING_OPTIONS.max_trees
    )
    assert trained.test_areas[:best_num_trees] == pytest.approx(
        auc_by_tree(trained.held_out, trained.model), abs=1e-15
    )

    examples = make_synthetic_examples(spark, 2).selectExpr(
        "float(a) a", "float(b) b", "float(c) c", "label"
    )
    scored = (
        splitting.compute_split_counts(examples, "label")
        .withColumn("log_odds", trained.model.log_odds())
        .toPandas()
    )
    losses = np.logaddexp(0, scored["log_odds"] * (1 - 2 * scored["label"]))
    assert trained.train_losses[best_num_trees - 1] == pytest.approx(
        np.average(losses, weights=scored["train"])
    )
    assert trained.train_losses == sorted(trained.train_losses, reverse=True)


def test_training_is_unaffected_by_partitioning_and_cache_eviction(
    spark, trained, monkeypatch
):
    original_sum = Shards.sum

    def sum_after_cache_eviction(shards, func):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_sum(shards, func)

    monkeypatch.setattr(Shards, "sum", sum_after_cache_eviction)
    retrained = train_classifier(
        make_synthetic_examples(spark, 7),
        ["a", "b", "c"],
        "label",
        replace(FAST_BOOSTING_OPTIONS, max_trees=18),
    )
    assert (retrained.train_losses, retrained.test_areas) == (
        trained.train_losses[:18],
        trained.test_areas[:18],
    )


def test_shard_sum_returns_one_result_to_driver_for_many_partitions(spark):
    with Shards(spark.range(0, 24, 1, 12), len) as shards, measured(spark) as metrics:
        (totals,) = shards.sum(lambda row_count: [np.full(50_000, float(row_count))])
    assert (totals == 24).all()
    assert metrics.returned < 2 * totals.nbytes


def test_single_class_gives_constant_model_and_empty_input_raises(spark):
    df = spark.range(9).selectExpr("id AS a", "1 AS label")
    options = replace(FAST_BOOSTING_OPTIONS, patience=1)
    result = train_classifier(df, ["a"], "label", options)
    assert result.test_areas == [None, None] and min(result.model.trees[0].leaves) > 0
    with pytest.raises(ValueError, match="no rows"):
        train_classifier(df.limit(0), ["a"], "label", options)


def test_recent_history_does_not_leak_same_second_or_future_tips(spark, odd_dir):
    trips = read_input(spark, odd_dir, "trips")
    cutoff = datetime(2015, 1, 15, 8)
    masked_trips = trips.withColumn(
        "tip_amount", when(~Period(cutoff).contains(PICKUP_COLUMN), col("tip_amount"))
    )
    before, after = (
        extra_features.with_recent_history(df)
        .where(Period(last=cutoff).contains(PICKUP_COLUMN))
        .select(
            PICKUP_COLUMN,
            "trip_distance",
            "fare_amount",
            "passenger_count",
            *extra_features.RECENT_HISTORY_FEATURES,
        )
        for df in (trips, masked_trips)
    )
    assert_same_rows(before, after)


@pytest.fixture(scope="module")
def training_rows(small_dir):
    rows = run_duckdb_query(small_dir, training_sql.TRAINING_SET).to_pandas()
    return rows.assign(
        hour_rate=rows.groupby("hour_of_day")["target"].transform("mean")
    )


def test_tip_amount_does_not_affect_trip_tie_breaking(spark, tmp_path):
    def get_previous_distances(tip_offset):
        tied_trips = [
            {
                PICKUP_COLUMN: datetime(2015, 1, 1, 0, n // 2),
                "trip_distance": n // 2 + 1,
            }
            for n in range(60)
        ]
        rows = [
            row | {"tip_amount": n + tip_offset, "pickup_zone_id": n}
            for n, row in enumerate(tied_trips)
        ]
        write_input(tmp_path, "trips", rows)
        features_df = extra_features.with_recent_history(
            read_input(spark, str(tmp_path), "trips")
        )
        return collect_sorted_tuples(
            features_df.select("pickup_zone_id", "prev_trip_distance")
        )

    assert (
        get_previous_distances(0)
        == get_previous_distances(0.01)
        == [(n, (n + 1) // 2) for n in range(60)]
    )
