"""Create DataFrames from the input tables and from small in-memory results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabrank.sources.schemas import INPUTS, Columns, to_ddl


@runtime_checkable
class Inputs(Protocol):
    """A provider of input tables that are not plain files, such as the one returned by ``Warehouse.over``."""

    def read(self, name: str) -> DataFrame: ...


# The type of every job's ``data_dir`` parameter.
InputSource = str | Inputs


def read_input(spark: SparkSession, data_dir: InputSource, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema, matching columns by name."""
    if isinstance(data_dir, Inputs):
        return data_dir.read(name)
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Convert a few Python rows to a local relation, which Spark reads without starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
