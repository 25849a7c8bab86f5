"""Helpers for materializing intermediate tables in shared scratch storage and joining against them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from cabrank.functions.numbers import total
from cabrank.operators.skew import fits_broadcast, join_dimension
from cabrank.sources.files import PARQUET_OPTIONS, new_scratch_path

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row memory overhead, so that a table of empty strings still has a non-zero size estimate.
_ROW_BYTES = 64

# Up to this many documents per key is still a small fraction of a task's data.
_HOT_KEY_THRESHOLD = 64


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss.

    The upstream shuffle files are not needed after the write, so Spark is configured to remove them
    immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``materialize`` function for temporary tables scoped to the ``with`` block.

    The tables are written to a new, uniquely named directory that is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, "work")
    table_ids = count()
    try:
        yield lambda df: materialize(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_or_salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized table of numeric and string columns, broadcasting it if small and salting hot keys otherwise."""
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    return join_dimension(facts, dimension, on, how)


def transform_hot_keys(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the rows of hot keys and pass all other rows through unchanged.

    Keys are counted exactly, because large texts can fill a task long before sampling would detect the skew.
    """
    hot_keys = (
        df.groupBy(key).count().filter(col("count") > _HOT_KEY_THRESHOLD).select(key)
    )
    if not hot_keys.count():
        return df
    hot_keys = materialize(hot_keys)
    return broadcast_or_salted_join(df, hot_keys, [key], "left_anti").unionByName(
        transform(broadcast_or_salted_join(df, hot_keys, [key], "left_semi"))
    )


def estimate_memory_bytes(df: DataFrame, column: str) -> int:
    """Estimate the in-memory size of ``df``, assuming one string or binary column dominates the row size."""
    return df.agg(total(coalesce(octet_length(column), lit(0)) + _ROW_BYTES)).first()[0]
