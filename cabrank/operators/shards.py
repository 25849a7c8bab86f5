"""Cache a table for iterative algorithms that only need a sum from each pass.

Boosting and k-means read the same rows many times. Decoding them into NumPy once and caching the
arrays on the executors makes a pass several times cheaper than a fresh DataFrame job. The cache
keeps its lineage, so a lost executor's partitions are simply recomputed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cabrank.operators.matrices import pieces
from cabrank.session import short_batches

_SHARD_BYTES = 4 << 20

# Maximum number of partial sums merged by a single reducer.
_FAN_IN = 64


@dataclass(frozen=True)
class FinalizedAggregation:
    """An aggregation finalized on an executor. Only the result of applying ``conclude`` to its totals is collected."""

    measure: Callable[[object], list[np.ndarray]]
    conclude: Callable[[list[np.ndarray]], Any]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in pieces(batches):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _SHARD_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class Shards:
    """A DataFrame cached in shards of a few megabytes. Use it as a context manager.

    ``decode`` must return NumPy arrays, or plain lists and tuples of them.
    """

    def __init__(self, rows: DataFrame, decode: Callable[[pa.Table], object]):
        def serialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                yield pa.record_batch({"shard": [pickle.dumps(decode(table))]})

        self.context = rows.sparkSession.sparkContext
        # An RDD captures the session config in effect when it is created.
        with short_batches(rows.sparkSession):
            self._shards = rows.mapInArrow(serialize_shards, "shard binary").rdd
        self._cached = []
        self.update(lambda row: pickle.loads(row.shard))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def update(self, transform: Callable[[object], object]) -> None:
        """Replace each shard with the result of ``transform``, evaluated lazily in the next pass."""
        self._shards = self._shards.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(self._shards)

    def sum(
        self, aggregate: Callable[[object], list[np.ndarray]] | FinalizedAggregation
    ) -> Any:
        """Sum each of the arrays that ``aggregate`` returns across all shards. The table must not be empty.

        One result is collected regardless of the partition count: the totals, or their finalized value.
        """
        aggregate, finalize = (
            (aggregate.measure, aggregate.conclude)
            if isinstance(aggregate, FinalizedAggregation)
            else (aggregate, list)
        )

        def merge_sums(
            left: list[np.ndarray], right: list[np.ndarray]
        ) -> list[np.ndarray]:
            return [np.add(a, b, dtype=np.float64) for a, b in zip(left, right)]

        def key_by_reducer(
            partition_id: int, sums: Iterator[list[np.ndarray]]
        ) -> Iterator[tuple[int, list[np.ndarray]]]:
            return ((partition_id // _FAN_IN, partial_sum) for partial_sum in sums)

        sums, num_partitions = (
            self._shards.map(aggregate),
            self._shards.getNumPartitions(),
        )
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            sums = (
                sums.mapPartitionsWithIndex(key_by_reducer)
                .reduceByKey(merge_sums, num_partitions, int)
                .values()
            )
        (result,) = sums.mapPartitions(
            lambda partial_sums: [finalize(reduce(merge_sums, partial_sums))]
        ).collect()
        self._release(keep=1)
        return result

    def sum_rows(
        self, aggregate: Callable[[object], tuple[np.ndarray, np.ndarray]], shape: tuple
    ) -> np.ndarray:
        """Accumulate a large matrix to which each shard contributes a few indexed rows.

        The rows are reduced by index on the executors, so each is collected once regardless of the shard count.
        """

        def key_by_row_index(shard: object) -> Iterator[tuple[int, np.ndarray]]:
            indices, rows = aggregate(shard)
            # Copy each row: a view would keep the shard's whole matrix in memory until the task ends.
            return zip(indices.tolist(), map(np.copy, rows))

        totals = np.zeros(shape)
        num_reducers = min(self._shards.getNumPartitions(), shape[0])
        for index, row in (
            self._shards.flatMap(key_by_row_index)
            .reduceByKey(np.add, num_reducers, int)
            .collect()
        ):
            totals[index] = row
        return totals

    def collect(self, summarize: Callable[[object], object]) -> list:
        """Apply ``summarize`` to each shard and collect the results, which must be small."""
        return self._shards.map(summarize).collect()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
