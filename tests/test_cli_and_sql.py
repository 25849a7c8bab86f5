import math
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabrank import cli, sql
from cabrank.plans import evaluation_sql
from cabrank.sources.inputs import read_input
from cabrank.sources.models import read_model
from cabrank.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir):
    warehouse = Warehouse(spark)
    warehouse.insert_trips(read_input(spark, odd_dir, "trips"))
    warehouse.zones.replace(read_input(spark, odd_dir, "zones"))
    warehouse.predictions.append(read_input(spark, odd_dir, "prediction_log"))
    warehouse.models.save("deployed", read_model(spark, odd_dir, "tip_baseline"))
    sql.register(warehouse)
    return warehouse


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session and reads back its output."""
    monkeypatch.setattr(cli, "session_builder", lambda _: SparkSession.builder)

    def run_cli(*args):
        output_dir = str(tmp_path_factory.mktemp("cli") / "result")
        cli.main([*args, "--save", output_dir])
        return spark.read.parquet(output_dir)

    return run_cli


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = set(capsys.readouterr().out.split())
    assert {"feature_table", "score_stream"} <= help_tokens
    assert not {"read_input", "zone_index", "trips_for"} & help_tokens


def test_job_parameters_are_exposed_as_cli_options(run, odd_dir, warehouse):
    top_k_args = ("score_top_k", odd_dir, "--period", "2015-05-09..", "--k", "3")
    scored_df = run(
        *top_k_args, "--model", "deployed", "--models-dir", warehouse.models.path
    )
    assert scored_df.filter("pickup_datetime >= '2015-05-09'").count() == 3
    assert_same_rows(scored_df, run(*top_k_args, "--model", "tip_baseline"))


def test_sql_joins_predictions_to_outcomes(run, odd_dir, warehouse):
    join_sql = """SELECT trip_id, outcomes.pickup_datetime, tip_probability, predicted_at, actual
               FROM predictions JOIN outcomes USING (trip_id)"""
    assert_same_rows(
        run("sql", warehouse.path, join_sql),
        run_duckdb_query(odd_dir, evaluation_sql.PREDICTION_ACTUALS),
    )


def test_sql_scores_with_a_registered_model(spark, odd_dir, warehouse):
    reference_sql = f"SELECT probe_log_odds FROM ({evaluation_sql.MODEL_ROUNDTRIP}) WHERE model_name = 'tip_baseline'"
    actual_df = spark.sql(
        "SELECT model_log_odds('deployed', 1, 1, 0, 2.5, 1, 10) AS probe_log_odds"
    )
    assert_same_rows(actual_df, run_duckdb_query(odd_dir, reference_sql))


@pytest.mark.parametrize(
    ("vector", "expected"),
    [
        ("2, 0", 0),
        ("1, 1", 1 - math.sqrt(0.5)),
        ("-1, 0", 2),
        ("0, 0", None),
        ("1, 0, 0", None),
    ],
)
def test_sql_cosine_distance(spark, warehouse, vector, expected):
    assert spark.sql(f"SELECT cosine_distance(array(1, 0), array({vector}))").first()[
        0
    ] == pytest.approx(expected)


def test_sql_searches_zone_vectors(spark, warehouse):
    query_vector = spark.sql("SELECT embedding FROM zones WHERE zone_id = 2").first()[0]
    matches_df = spark.sql(
        "SELECT DISTINCT zone_id FROM zones WHERE cosine_distance(embedding, ?) < 1e-9",
        [query_vector],
    )
    assert collect_sorted_tuples(matches_df) == [(2,)]


def test_job_reads_inputs_from_warehouse(run, odd_dir, warehouse, tmp_path):
    calibration_df = run("calibration", str(tmp_path), "--warehouse", warehouse.path)
    assert_same_rows(
        calibration_df, run_duckdb_query(odd_dir, evaluation_sql.CALIBRATION)
    )


@pytest.fixture(scope="module")
def only_two_readable_months(spark, odd_dir, tmp_path_factory):
    """Return a warehouse with all partitions except January and February 2015 corrupted, so unpruned scans fail."""
    warehouse = Warehouse(
        spark.newSession(), str(tmp_path_factory.mktemp("two months"))
    )
    warehouse.trips.append(read_input(warehouse.spark, odd_dir, "trips"))
    for file in Path(warehouse.path).rglob("*.parquet"):
        if file.parent.name not in ("pickup_month=201501", "pickup_month=201502"):
            file.write_bytes(b"unreadable")
    return warehouse


@pytest.mark.parametrize(
    "rest",
    [
        "trips WHERE pickup_datetime BETWEEN '2015-01-01' AND '2015-02-01';",
        "trips t WHERE '2015-03-01' > t.pickup_datetime AND t.pickup_datetime >= DATE '2015-01-15' -- half-open",
        "(SELECT pickup_datetime AS t FROM trips) AS renamed "
        "WHERE t = '2015-01-15 08:00:00' OR t BETWEEN '2015-02-01' AND '2015-02-09'",
        "trips WHERE pickup_datetime > '2200-01-01'",
    ],
)
def test_simple_timestamp_filters_prune_month_partitions(
    odd_dir, only_two_readable_months, rest
):
    statement = f"SELECT count(*) AS n FROM {rest}"
    assert_same_rows(
        sql.query(only_two_readable_months, statement),
        run_duckdb_query(odd_dir, statement),
    )


@pytest.mark.parametrize(
    "condition",
    [
        "pickup_datetime >= '2015-03-01'",
        "pickup_datetime < '2015-02-01' OR fare_amount > 50",
        "NOT (pickup_datetime BETWEEN '2015-01-01' AND '2015-02-01')",
        "pickup_datetime < '2015-02-01' "
        "AND fare_amount IN (SELECT fare_amount FROM trips WHERE pickup_datetime > '2015-05-01')",
    ],
)
def test_partition_pruning_preserves_results_and_leaves_views_unfiltered(
    spark, odd_dir, warehouse, condition
):
    statement = f"SELECT count(*) AS n FROM trips WHERE {condition}"
    assert_same_rows(
        sql.query(warehouse, statement), run_duckdb_query(odd_dir, statement)
    )
    assert spark.table("trips").count() == warehouse.trips.read().count()
