from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, raise_error

from cabrank.functions.times import Period
from cabrank.sources.files import (
    ConcurrentWriteError,
    VersionedDocument,
    new_scratch_path,
)
from cabrank.sources.inputs import read_input
from cabrank.sources.monthly import read_period
from cabrank.sources.schemas import TRIPS
from cabrank.sources.tables import SourceBatches, Layout, Table
from cabrank.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    crash_before_publishing,
    measured,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

LAYOUT = Layout(
    {"id": "int", "note": "string", "tens": "int"},
    ("id",),
    "tens",
    {"note": "'-'", "tens": "id DIV 10"},
)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), LAYOUT)
    table.append(spark.range(8, 12), SourceBatches("source", [1]))
    return table


def ids(table):
    return [row_id for (row_id,) in collect_sorted_tuples(table.read().select("id"))]


def test_append_casts_columns_and_fills_defaults(table):
    assert table.read().dtypes == list(LAYOUT.columns.items())
    assert collect_sorted_tuples(table.read(partitions=[1])) == [
        (10, "-", 1),
        (11, "-", 1),
    ]


@pytest.mark.parametrize("ordered", [False, True])
def test_compaction_sorts_each_partition_in_separate_task(spark, tmp_path, ordered):
    table = Table(spark, str(tmp_path), replace(LAYOUT, ordered=ordered))
    for start_id in (0, 1):
        table.append(spark.range(start_id, 30, 2, 1))
    with measured(spark) as task_metrics:
        table.compact()
    assert task_metrics.task_rows <= 10
    assert ids(table) == list(range(30)) and len(table.read().inputFiles()) == 3


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, table):
    table.create()
    assert table.version() == 1
    with pytest.raises(ValueError, match="already holds a table"):
        Table(spark, table.path, Layout({"id": "string"}, ("id",))).create()


def test_append_rejects_missing_columns_and_null_partition_values(spark, table):
    with pytest.raises(ValueError, match="required columns"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="tens is null"):
        table.append(spark.sql("SELECT NULL AS id"))


def test_append_is_idempotent_per_source_batch(spark, table):
    assert table.append(spark.range(3), SourceBatches("source", [1])).isEmpty()
    table.append(spark.range(1), SourceBatches("another source", [1]))
    assert ids(table) == [0, 8, 9, 10, 11]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, table):
    with crash_before_publishing("table"):
        table.append(spark.range(2), SourceBatches("source", [2]))
    assert ids(table) == [8, 9, 10, 11]
    table.append(spark.range(2), SourceBatches("source", [2]))
    assert ids(table) == [0, 1, 8, 9, 10, 11]
    assert len(table.unused_folders()) == 1


def test_failed_rewrite_preserves_existing_rows(table):
    with pytest.raises(PySparkException, match="broken"):
        table.rewrite(lambda df: df.withColumn("note", raise_error("broken")))
    assert ids(table) == [8, 9, 10, 11]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, table
):
    snapshot_df = table.read()
    other_partition_files = table.read([0]).inputFiles()
    table.replace(spark.range(0), partitions=[1])
    assert table.read().inputFiles() == other_partition_files
    assert snapshot_df.count() == 4
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(spark.range(25, 26), partitions=[1])


def test_rewrite_fails_on_concurrent_append_without_losing_rows(spark, table):
    def append_during_rewrite(df):
        table.append(spark.range(1))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(append_during_rewrite)
    assert ids(table) == [0, 8, 9, 10, 11]


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table):
    table.replace(spark.range(10, 13), partitions=[1])
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_consecutive_batches_are_recorded_as_one_range(spark, table):
    table.append(spark.range(0), SourceBatches("source", [*range(2, 500), 700]))
    assert VersionedDocument(spark, f"{table.path}/_versions").read()["batches"] == {
        "source": [[1, 499], [700, 700]]
    }
    assert table.holds(SourceBatches("source", [250, 700])) and not table.holds(
        SourceBatches("source", [499, 500])
    )


@pytest.mark.parametrize(
    ("name", "key"), [("zones", "zone_id"), ("trips", "pickup_datetime")]
)
def test_files_from_one_write_have_non_overlapping_key_ranges(
    spark, odd_dir, name, key
):
    table = getattr(Warehouse(spark), name)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(read_input(spark, odd_dir, name))
    key_ranges = collect_sorted_tuples(
        table.read()
        .groupBy(input_file_name().alias("file"))
        .agg(F.min(key), F.max(key))
        .drop("file")
    )
    assert len(key_ranges) >= 8
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))


def test_versioned_document_reads_latest_version(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    for version in range(1, 12):
        document.write({"number": version})
        assert (document.version(), document.read()) == (version, {"number": version})


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=stub_context), "test")


class TestTripTable:
    @pytest.fixture(scope="class")
    @classmethod
    def trips(cls, spark, odd_dir, tmp_path_factory):
        table = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))).trips
        table.append(read_input(spark, odd_dir, "trips"))
        return table

    def test_write_read_round_trip(self, spark, odd_dir, trips):
        assert_same_rows(
            trips.read().select(*TRIPS), read_input(spark, odd_dir, "trips")
        )

    def test_each_file_contains_one_month_sorted_by_pickup_time(self, trips):
        files = list(Path(trips.path).rglob("*.parquet"))
        assert len(files) > 5
        for file in files:
            pickups = pq.ParquetFile(file).read()["pickup_datetime"].to_pylist()
            assert pickups == sorted(pickups)
            assert {f"pickup_month={pickup:%Y%m}" for pickup in pickups} == {
                file.parent.name
            }

    def test_read_period_prunes_partitions_and_columns_and_pushes_down_date_filter(
        self, trips
    ):
        plan = get_physical_plan(
            read_period(
                trips, Period(datetime(2015, 1, 15), datetime(2015, 2, 2))
            ).select("tip_amount")
        )
        partition_filters = next(
            line for line in plan.splitlines() if line.startswith("PartitionFilters")
        )
        assert ">= 201501" in partition_filters and "<= 201502" in partition_filters
        assert "GreaterThanOrEqual(pickup_date,2015-01-15)" in plan
        assert "fare_amount" not in plan
