"""Corpus-wide aggregation for keys that far outnumber documents, such as words, shingles and anchors.

Shuffling one Spark row per key would move many times the corpus size, and hot keys would cause skew.
Instead, documents are grouped into *shards* of a few megabytes. Each shard pre-aggregates to one
entry per key and sends one row of packed entries to each *bucket*, a range of key hashes. Responses
preserve request order, so they omit the keys. A bucket receives at most one entry per key per shard,
regardless of key frequency, and the texts are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from cabrank.llm.arrays import pack_binary, find_run_offsets, unpack_binary
from cabrank.llm.staging import materialize, transform_hot_keys

SHARD_BYTES = 4 << 20
_ENTRIES_PER_BUCKET = 1_000_000

# A shard's distinct 64-bit keys in ascending order, plus named columns with one value per key.
Entries = tuple[np.ndarray, Mapping[str, np.ndarray]]


def group_by_shard(
    df: DataFrame, size: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Repartition by a new ``shard`` column hashed from ``label``. ``size`` is the total input size in bytes."""
    num_shards = max(
        math.ceil(size / shard_bytes),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.withColumn("shard", pmod(xxhash64("label"), lit(num_shards))).repartition(
        "shard"
    )


def shard_documents(docs: DataFrame, size: int) -> DataFrame:
    """Shard documents by ``doc_id``. Rows with a hot id, including null, are spread by input position."""

    def label_by_position(df: DataFrame) -> DataFrame:
        # Materialize so that shard assignments stay the same across requests, responses and recomputation.
        return materialize(df.withColumn("label", monotonically_increasing_id()))

    return group_by_shard(
        transform_hot_keys(
            docs.withColumn("label", xxhash64("doc_id")), "label", label_by_position
        ),
        size,
    )


def bucket_count(num_entries: float) -> int:
    """Return the number of buckets needed for each bucket's entries to fit in task memory."""
    return max(16, math.ceil(num_entries / _ENTRIES_PER_BUCKET))


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each key's bucket. The mapping preserves key order and ignores the lower 32 bits."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def deal(entries: Entries, num_buckets: int, key_type: type) -> pa.Table:
    """Partition entries into one row per non-empty bucket, packing ``key`` and the value columns as binary."""
    keys, columns = entries
    bucket_ids = assign_buckets(keys, num_buckets)
    offsets = find_run_offsets(bucket_ids)
    packed = {
        name: pack_binary(values, offsets)
        for name, values in {"key": keys.astype(key_type), **columns}.items()
    }
    return pa.table({"bucket": bucket_ids[offsets[:-1]], **packed})


def scatter_requests(
    shards: DataFrame,
    build_entries: Callable[[pa.Table], Entries],
    columns: list[str],
    num_buckets: int,
    key_type: type,
) -> DataFrame:
    """Partition each shard's entries by bucket and tag them with the shard id for routing responses."""

    def build_requests(shard: pa.Table) -> pa.Table:
        requests = deal(build_entries(shard), num_buckets, key_type)
        return requests.append_column(
            "shard", pa.repeat(shard["shard"][0], len(requests))
        )

    return shards.groupBy("shard").applyInArrow(
        build_requests, message_schema("key", *columns)
    )


def message_schema(*packed_columns: str) -> str:
    return ", ".join(
        ["bucket long", *(f"{name} binary" for name in packed_columns), "shard long"]
    )


def gather_responses(
    shards: DataFrame,
    responses: DataFrame,
    dtypes: Mapping[str, type],
    finalize: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize`` with each shard's rows and its response values, aligned with the shard's keys."""

    def process_responses(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        shard_responses = shard_responses.sort_by("bucket")
        return finalize(
            shard,
            {
                name: unpack_binary(shard_responses[name], dtype)[0]
                for name, dtype in dtypes.items()
            },
        )

    return (
        shards.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(process_responses, schema)
    )


@dataclass(frozen=True)
class KeyedAggregator:
    """Aggregates unsigned columns by key across the corpus and returns the results to each shard.

    ``columns`` maps each column to its reduction and dtype; results saturate at the dtype's maximum.
    With a 32-bit ``key_type``, about one key in 4,000 collides with another and is aggregated with it.
    """

    columns: Mapping[str, tuple[np.ufunc, type]]
    buckets: int
    key_type: type = np.uint64

    def run(
        self,
        shards: DataFrame,
        build_entries: Callable[[pa.Table], Entries],
        finalize: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        requests = scatter_requests(
            shards, build_entries, list(self.columns), self.buckets, self.key_type
        )
        by_bucket = requests.groupBy("bucket")
        responses = by_bucket.applyInArrow(
            lambda table: self._reduce(table), message_schema(*self.columns)
        )
        return gather_responses(
            shards,
            responses,
            {name: dtype for name, (_, dtype) in self.columns.items()},
            finalize,
            schema,
        )

    def _reduce(self, requests: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(requests["key"], self.key_type)
        sort_order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[sort_order])
        responses = {}
        for name, (reduction, dtype) in self.columns.items():
            totals = reduction.reduceat(
                unpack_binary(requests[name], dtype)[0][sort_order],
                run_offsets[:-1],
                dtype=np.uint64,
            )
            values = np.empty(len(keys), dtype)
            values[sort_order] = np.repeat(
                np.minimum(totals, np.iinfo(dtype).max).astype(dtype),
                np.diff(run_offsets),
            )
            responses[name] = pack_binary(values, offsets)
        return pa.table(
            {"bucket": requests["bucket"], **responses, "shard": requests["shard"]}
        )
