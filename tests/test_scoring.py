import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count

from cabrank.operators.borders import get_model_borders, group_by_borders, with_log_odds
from cabrank.operators.ensemble import Ensemble, Tree, register_sql_function
from cabrank.plans import scoring, scoring_sql
from cabrank.session import SCORE_TABLE_SIZE
from cabrank.sources.inputs import create_local_df
from cabrank.sources.models import ModelRegistry, UnknownModelError
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

MODEL = Ensemble(
    ("a", "b"),
    (Tree((0, 1), (0.1, -5.0), (1.0, 2.0, 4.0, 8.0)), Tree(leaves=(0.5,))),
    {"note": [1]},
)
ROWS = [(0.1, -5.0), (0.11, None), (np.nan, 0.0), (9.0, 9.0), (8.0, 8.0)]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, {"a": "float", "b": "float"})


@pytest.mark.parametrize("table_size", [4, 3], ids=["looked up", "through the trees"])
def test_missing_or_equal_feature_does_not_exceed_split_border(
    spark, as_if_large, rows, table_size
):
    with settings(spark, {SCORE_TABLE_SIZE.key: table_size}):
        scored_df = with_log_odds(rows, MODEL, [col("a"), col("b")], "log_odds")
    assert ("Python" in get_physical_plan(scored_df)) == (table_size < 4)
    assert [row.log_odds for row in scored_df.collect()] == [1.5, 2.5, 4.5, 8.5, 8.5]


def test_grouping_by_borders_preserves_row_scores(rows):
    grouped_df = group_by_borders(
        rows, get_model_borders(MODEL), count("*").alias("rows")
    )
    assert collect_sorted_tuples(grouped_df.select(MODEL.log_odds(), "rows")) == [
        (1.5, 1),
        (2.5, 1),
        (4.5, 1),
        (8.5, 2),
    ]


def test_rejects_malformed_models_and_wrong_feature_count():
    with pytest.raises(ValueError, match="2 leaves"):
        Ensemble(("a",), (Tree((0,), (1.0,), (1.0,)),))
    with pytest.raises(ValueError, match="does not have"):
        Ensemble(("a",), (Tree((1,), (1.0,), (1.0, 2.0)),))
    with pytest.raises(ValueError, match="takes 2 features"):
        MODEL.evaluate(np.zeros((3, 1)))


def test_sql_udf_selects_model_per_row(spark):
    register_sql_function(spark, {"whole": MODEL, "cut": MODEL.cut(1)})
    scored_df = spark.sql(
        "SELECT name, model_log_odds(name, 2.5, NULL) FROM VALUES ('whole'), ('cut') AS models(name)"
    )
    assert collect_sorted_tuples(scored_df) == [("cut", 2.0), ("whole", 2.5)]


@pytest.mark.parametrize(
    ("call", "message"),
    [("'other', 1, 2", "unknown model"), ("'whole', 1", "takes 2 features")],
)
def test_sql_udf_raises_descriptive_error_for_invalid_arguments(spark, call, message):
    register_sql_function(spark, {"whole": MODEL})
    with pytest.raises(PythonException, match=message):
        spark.sql(f"SELECT model_log_odds({call})").collect()


def test_saving_existing_name_updates_only_that_model(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    for name, model in (
        ("first", MODEL),
        ("../odd: name*", MODEL),
        ("first", MODEL.cut(1)),
    ):
        registry.save(name, model)

    reopened = ModelRegistry(spark.newSession(), str(tmp_path))
    assert reopened.load_all() == {"first": MODEL.cut(1), "../odd: name*": MODEL}
    assert reopened.load("first", version=1) == MODEL
    assert reopened.location("first").startswith(str(tmp_path))
    with pytest.raises(UnknownModelError, match="second"):
        reopened.load("second")


def test_stored_predictions_include_write_timestamp(spark, odd_dir):
    stored_df = scoring.batch_score_write(spark, odd_dir)
    recent_df = stored_df.filter(
        "predicted_at BETWEEN localtimestamp() - INTERVAL 2 HOURS AND localtimestamp()"
    )
    assert_same_rows(
        recent_df.drop("predicted_at"),
        run_duckdb_query(odd_dir, scoring_sql.HALF_YEAR_PREDICTIONS),
    )


def test_prediction_backfill_is_idempotent(spark, odd_dir, tmp_path):
    assert not scoring.score_missing_trips(spark, odd_dir, str(tmp_path)).isEmpty()
    assert scoring.score_missing_trips(spark, odd_dir, str(tmp_path)).isEmpty()


def test_rescoring_is_idempotent_and_rewrites_only_target_partition(
    spark, odd_dir, tmp_path
):
    first_run_df, second_run_df = (
        scoring.rescore_month(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)
    rewritten_files = set(first_run_df.inputFiles()) ^ set(second_run_df.inputFiles())
    assert rewritten_files and all(
        "pickup_month=201503" in file for file in rewritten_files
    )
