import pytest
from pyspark.errors import StreamingQueryException

from cabrank.operators.hourly import finalize_states
from cabrank.plans import (
    evaluation_sql,
    feature_store_sql,
    loading_sql,
    search_sql,
    zones_sql,
)
from cabrank.sources.hourly_store import HourlyStore
from cabrank.sources.inputs import read_input
from cabrank.streaming import jobs, jobs_sql, streams
from tests.support import Interrupted, assert_same_rows, run_duckdb_query

EXPECTED_SQL_BY_JOB = {
    jobs.trip_load_stream: loading_sql.TRIP_LOAD,
    jobs.feature_state_stream: feature_store_sql.HOURLY_VALUES_OF_HISTORY,
    jobs.window_features_stream: jobs_sql.WINDOW_FEATURES,
    jobs.score_stream: jobs_sql.ALL_PREDICTIONS,
    jobs.calibration_stream: evaluation_sql.CALIBRATION,
    jobs.search_stream: search_sql.KNN_EXACT,
    jobs.zone_vector_stream: zones_sql.ZONE_VECTOR_MERGE,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_a_restarted_stream_ends_with_the_batch_result(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    """The crash comes at the worst moment: the sink has stored a batch, but Spark has not noted that."""
    start, offered = streams.start, []

    def start_with_one_crash(stream, sink, checkpoint):
        def crashing(rows, batch):
            sink(rows, batch)
            offered.extend(batch.numbers)
            if len(offered) == 2:
                raise Interrupted

        return start(stream, crashing, checkpoint)

    monkeypatch.setattr(streams, "start", start_with_one_crash)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        run_duckdb_query(odd_dir, EXPECTED_SQL_BY_JOB[job]),
    )
    assert offered == [0, 1, 1, 2]


def test_new_files_are_picked_up_and_a_new_checkpoint_counts_afresh(
    spark, odd_dir, tmp_path
):
    trips = read_input(spark, odd_dir, "trips")
    store = HourlyStore(spark)
    landing = str(tmp_path / "landing")

    def drain(checkpoint):
        streams.start(
            streams.read_parquet_stream(spark, landing, "trips"),
            store.add,
            str(tmp_path / checkpoint),
        ).awaitTermination()
        return finalize_states(store.states(), by=[]).first().trip_count / trips.count()

    trips.write.parquet(landing)
    assert drain("first") == 1
    trips.write.mode("append").parquet(landing)
    assert drain("first") == 2
    assert drain("second") == 4


def test_a_folder_of_uneven_files_is_replayed_whole(spark, odd_dir, tmp_path):
    trips = read_input(spark, odd_dir, "trips")
    sizes = []
    for rows in (trips, trips.limit(1), trips.limit(2)):
        rows.write.mode("append").parquet(str(tmp_path / "trips.parquet"))
    streams.replay(
        spark,
        str(tmp_path),
        "trips",
        lambda rows, _: sizes.append(rows.count()),
        str(tmp_path / "state"),
    )
    assert len(sizes) > 1 and sum(sizes) == trips.count() + 3


@pytest.mark.parametrize("files", [1, 2, 3])
def test_a_late_file_is_counted_once_however_few_files_came_before(
    spark, odd_dir, tmp_path, files
):
    trips = read_input(spark, odd_dir, "trips")
    landing = str(tmp_path / "trips.parquet")

    def counted():
        served = jobs.feature_state_stream(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return served.selectExpr("sum(trip_count)").first()[0]

    trips.repartition(files).write.parquet(landing)
    assert counted() == trips.count()
    trips.limit(40).write.mode("append").parquet(landing)
    assert counted() == counted() == trips.count() + 40


def test_the_pieces_of_a_plain_file_live_as_long_as_the_checkpoint(
    spark, odd_dir, tmp_path
):
    streams.replay(spark, odd_dir, "trips", lambda rows, _: None, str(tmp_path))
    assert len(list(tmp_path.glob("pieces-*/*.parquet"))) == 3
