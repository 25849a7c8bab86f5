"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cabrank.sources.files import Folder
from cabrank.sources.inputs import create_local_df
from cabrank.sources.schemas import INPUTS

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES |= {
    f"array<{sql_type}>": pa.list_(arrow_type)
    for sql_type, arrow_type in _ARROW_TYPES.items()
}


def write_input(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write an input table as Parquet. Missing columns are filled with null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in INPUTS[table_name].items()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing columns are filled with null."""
    return create_local_df(
        spark,
        [[row.get(column) for column in INPUTS[table_name]] for row in rows],
        INPUTS[table_name],
    )


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession):
    """Collect task metrics for the Spark jobs run in a ``with`` block.

    The yielded object is populated on exit with ``wrote`` (shuffle and output bytes written),
    ``returned`` (result bytes sent to the driver) and ``task_rows`` (maximum shuffle records read by one task).
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace(wrote=0, returned=0, task_rows=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            metrics.wrote += (
                task_metrics.shuffleWriteMetrics().bytesWritten()
                + task_metrics.outputMetrics().bytesWritten()
            )
            metrics.returned += task_metrics.resultSize()
            metrics.task_rows = max(
                metrics.task_rows, task_metrics.shuffleReadMetrics().recordsRead()
            )


class Interrupted(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_before_publishing(path_part: str, after: int = 0):
    """Simulate a job being killed after a table's files are written but before they are committed."""
    original_publish = Folder.publish
    call_counter = count()

    def publish_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if path_part in folder.path and next(call_counter) >= after:
            raise Interrupted
        original_publish(folder, name, content)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert exc_info.errisinstance(Interrupted) or "Interrupted" in str(exc_info.value)


def brute_force_auc(scores, labels) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in INPUTS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-13, err_msg=field.name
            )
        else:
            assert _normalize_nan(actual_col.to_pylist()) == _normalize_nan(
                expected_col.to_pylist()
            ), field.name


def _normalize_nan(value):
    if isinstance(value, list):
        return [_normalize_nan(element) for element in value]
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
