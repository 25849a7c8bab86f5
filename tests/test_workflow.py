import pytest

from cabrank.operators.boosting import BoostingOptions
from cabrank.plans import features_sql, scoring_sql, training_sql, workflow
from cabrank.plans.shared_sql import VALID_FEED
from cabrank.plans.workflow import Workflow
from cabrank.sources.warehouse import Warehouse
from tests.support import crash_before_publishing, run_duckdb_query


def count_rows_over_loaded_trips(data_dir, sql):
    loaded_trips_cte = f"WITH trips AS (FROM main.trips UNION ALL SELECT * EXCLUDE (batch_no) FROM {VALID_FEED})"
    return run_duckdb_query(data_dir, f"{loaded_trips_cte} FROM ({sql})").num_rows


def test_workflow_loads_and_scores_exactly_once_after_two_crashes(
    spark, odd_dir, tmp_path
):
    path = str(tmp_path / "warehouse")

    def run_workflow():
        return Workflow(
            Warehouse(spark, path), odd_dir, options=BoostingOptions(max_trees=3)
        ).run()

    # Both crashes occur after a stage has written its output but before it is marked complete.
    with crash_before_publishing("warehouse/workflow"):
        run_workflow()
    with crash_before_publishing("warehouse/workflow", after=4):
        run_workflow()
    results = run_workflow()

    assert {stage: result["row_count"] for stage, result in results.items()} == {
        "load": count_rows_over_loaded_trips(odd_dir, "FROM trips"),
        "features": count_rows_over_loaded_trips(odd_dir, features_sql.FEATURE_TABLE),
        "embed": 60,
        "train": count_rows_over_loaded_trips(odd_dir, training_sql.TRAINING_SET),
        "score": count_rows_over_loaded_trips(
            odd_dir, scoring_sql.HALF_YEAR_PREDICTIONS
        ),
    }
    assert results["score"]["summary"]["total"] == results["score"]["row_count"]
    assert results["score"]["calibration"]

    report = workflow.full_run(
        spark, "no input is read for finished stages", path
    ).collect()
    assert [row.stage for row in report if row.metric is not None] == ["train", "score"]


def test_single_stage_run_rejects_missing_dependencies_and_unknown_stage(
    spark, odd_dir
):
    with pytest.raises(RuntimeError, match="needs"):
        workflow.full_run(spark, odd_dir, stage="score")
    with pytest.raises(ValueError, match="unknown stage"):
        workflow.full_run(spark, odd_dir, stage="deploy")
