import numpy as np
import pytest

from cabrank.operators import metrics, predictions
from cabrank.plans import evaluation, evaluation_sql
from cabrank.sources.inputs import create_local_df
from tests.support import (
    brute_force_auc,
    run_duckdb_query,
    make_input_df,
    collect_sorted_tuples,
)

SCORE_COUNTS_SCHEMA = {"score": "double", "positives": "bigint", "negatives": "bigint"}


def test_auc_gives_tied_scores_half_credit(spark):
    score_counts_df = create_local_df(
        spark, [(0.1, 0, 1), (0.4, 0, 1), (0.4, 1, 0), (0.8, 1, 0)], SCORE_COUNTS_SCHEMA
    )
    report = metrics.quality_report(score_counts_df).first()
    assert (report.cases, report.roc_auc, report.accuracy) == (4, 0.875, 0.75)


def test_auc_matches_brute_force_across_score_scales(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    scores_by_scale = {
        scale: (rng.normal(size=400) + labels).round(1) * scale
        for scale in (1e-9, 1.0, 1e300)
    }
    rows = [
        (scale, score, label, 1 - label)
        for scale in scores_by_scale
        for score, label in zip(scores_by_scale[scale], labels)
    ]
    auc_df = metrics.roc_auc(
        create_local_df(spark, rows, {"scale": "double", **SCORE_COUNTS_SCHEMA}),
        ["scale"],
    )
    assert dict(auc_df.select("scale", "roc_auc").collect()) == pytest.approx(
        {
            scale: brute_force_auc(scores, labels)
            for scale, scores in scores_by_scale.items()
        },
        abs=1e-15,
    )


def test_auc_handles_pair_counts_beyond_int64_range(spark):
    large_count = 10**15
    score_counts_df = create_local_df(
        spark,
        [(0.2, large_count, 3 * large_count), (0.7, large_count, large_count)],
        SCORE_COUNTS_SCHEMA,
    )
    assert metrics.roc_auc(score_counts_df).first().roc_auc == 0.625
    assert (
        metrics.histogram_auc(
            [large_count, large_count], [3 * large_count, large_count]
        )
        == 0.625
    )


def test_undefined_metrics_are_null(spark):
    empty_df = create_local_df(spark, [], SCORE_COUNTS_SCHEMA)
    assert collect_sorted_tuples(
        metrics.roc_auc(create_local_df(spark, [(0.3, 2, 0)], SCORE_COUNTS_SCHEMA))
    ) == [(2, 0, None)]
    assert (
        collect_sorted_tuples(metrics.roc_auc(empty_df))
        == collect_sorted_tuples(metrics.approximate_roc_auc(empty_df))
        == [(0, 0, None)]
    )
    assert collect_sorted_tuples(metrics.confusion_matrix(empty_df)) == [
        (0, 0, 0, 0, None)
    ]
    assert collect_sorted_tuples(
        predictions.summarize_predictions(make_input_df(spark, "prediction_log", []))
    ) == [(0, None, 0, None)]


def test_approximate_auc_is_within_tolerance(spark, tiny_dir):
    approximate = evaluation.roc_auc_approx(spark, tiny_dir).first().asDict()
    (exact,) = run_duckdb_query(
        tiny_dir, evaluation_sql.EXACT_AUC_OF_HISTORY
    ).to_pylist()
    assert approximate == pytest.approx(exact, abs=0.002)


def test_approximate_auc_meets_error_bound_when_all_scores_share_a_bin(spark):
    single_bin_df = create_local_df(
        spark, [(0.500001, 0, 9), (0.500002, 9, 0)], SCORE_COUNTS_SCHEMA
    )
    assert collect_sorted_tuples(metrics.approximate_roc_auc(single_bin_df)) == [
        (9, 9, 1.0)
    ]


def test_probability_bucket_rounds_inputs_to_four_decimal_places(spark):
    probabilities_df = create_local_df(
        spark, [(p,) for p in (0.05, 0.15, 0.25, 0.2501, 0.35, 0.95)], {"p": "float"}
    )
    assert [
        row[0]
        for row in probabilities_df.select(metrics.probability_bucket("p")).collect()
    ] == [0, 0.2, 0.2, 0.3, 0.4, 1]


@pytest.mark.parametrize(
    ("areas", "expected"),
    [
        ([], (0, 0)),
        ([0.6, 0.7], (2, 2)),
        ([0.6, 0.6, 0.6, 0.9], (1, 3)),
        ([0.6, 0.5, 0.7, 0.5, 0.5, 0.9], (3, 5)),
        ([None] * 9, (1, 3)),
    ],
)
def test_early_stopping_point(areas, expected):
    assert metrics.find_early_stopping_point(areas, patience=2) == expected
