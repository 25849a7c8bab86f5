"""Shuffle any number of rows into a uniformly random order and write them as equal-sized shards.

Implements the two-pass shuffle of Rao (1961) and Sandelius (1962). A seeded hash partitions the rows
into buckets that fit in memory, and each bucket is then permuted randomly. Concatenating the buckets
gives a uniform permutation, and each shard is a contiguous range of it. Rows go through a single
shuffle, with no global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cabrank.functions.numbers import total
from cabrank.llm.staging import materialize
from cabrank.operators.skew import SkewedKeys
from cabrank.sources.files import PARQUET_OPTIONS

_ROW_BYTES = 64


def write_shuffled_shards(
    df: DataFrame,
    path: str,
    shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Write the shuffled rows as Parquet under ``path/shard=N`` and return them. ``path`` must not exist.

    Adds ``shard`` and ``slot`` (the zero-based position within the shard), replacing any input columns
    with those names. Shard row counts differ by at most one. The order depends on the data, ``seed``
    and ``bucket_bytes``, but not on partitioning or task retries.

    Nulls, duplicate keys and duplicate rows are preserved. If a value of ``keys`` has too many rows for
    one bucket, those rows are salted with their input position, which then also affects the order.
    Empty input produces an empty table.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and the seed not negative")
    records = _with_shuffle_hash(df, keys, seed)
    record_str = col("record").cast("string")
    row_count, total_bytes = records.agg(
        count("*"), total(octet_length(record_str) + _ROW_BYTES)
    ).first()
    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    bucketed = records.select(
        pmod("draw", num_buckets).alias("bucket"),
        xxhash64(record_str).alias("tie"),
        "record",
    )
    shard_offsets = np.array([row_count * shard // shards for shard in range(shards)])

    def shuffle_bucket(bucket: pa.Table, offsets: pa.Table) -> pa.Table:
        bucket_id = offsets["bucket"][0].as_py()
        offset = offsets["first"][0].as_py()
        # Rows arrive in arbitrary order, so sort them first to make the permutation deterministic.
        order = np.argsort(bucket["tie"].to_numpy())[
            fisher_yates(len(bucket), np.random.default_rng([seed, bucket_id]))
        ]
        positions = offset + np.arange(len(bucket))
        shard_ids = np.searchsorted(shard_offsets, positions, "right") - 1
        slots = positions - shard_offsets[shard_ids]
        return pa.table(
            {
                "record": bucket["record"].take(order),
                "slot": slots,
                "shard": shard_ids.astype(np.int32),
            }
        )

    schema = (
        bucketed.select("record").schema.add("slot", "long").add("shard", "integer")
    )
    cogrouped = bucketed.groupBy("bucket").cogroup(
        _compute_bucket_offsets(bucketed, num_buckets).groupBy("bucket")
    )
    sharded = cogrouped.applyInArrow(shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.options(
        **PARQUET_OPTIONS
    ).partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(n)`` using the Fisher-Yates shuffle."""
    order = list(range(n))
    for i, j in enumerate(rng.integers(np.arange(n), n).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _with_shuffle_hash(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Pack each row into a ``record`` struct and add the seeded hash that determines its bucket."""
    records = df.select(
        xxhash64(lit(seed), *keys).alias("draw"), struct("*").alias("record")
    )
    records = records.withColumn("record", col("record").dropFields("shard", "slot"))
    if not (skewed_keys := SkewedKeys(records, ["draw"])):
        return records
    non_skewed, skewed = skewed_keys.separate(records)
    # Materialize the salted rows so that counting and filling the buckets use the same generated ids.
    return non_skewed.union(
        materialize(
            skewed.withColumn("draw", xxhash64("draw", monotonically_increasing_id()))
        )
    )


def _compute_bucket_offsets(bucketed: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each bucket's row offset (``first``) with a two-level prefix sum, so no task sees all buckets."""
    counts = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("band", floor(col("bucket") / math.isqrt(num_buckets)))
    )
    bands = counts.groupBy("band").agg(F.sum("count").alias("rows"))
    bands = bands.select(
        "band",
        (F.sum("rows").over(Window.orderBy("band")) - col("rows")).alias("before"),
    )
    offset_in_band = F.sum("count").over(
        Window.partitionBy("band").orderBy("bucket")
    ) - col("count")
    return counts.join(bands, "band").select(
        col("bucket").alias("bucket"), (col("before") + offset_in_band).alias("first")
    )
