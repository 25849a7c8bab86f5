"""SparkSession setup and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config property. Settings affect physical execution but never change exact results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Skew threshold: a join or window key is split across tasks only if it has more rows than this.
HEAVY_KEY_ROWS = Setting("spark.cabrank.heavyKeyRows", 100_000)

# Grouped windows are partitioned so that each task sorts at most roughly this many rows.
WINDOW_TASK_ROWS = Setting("spark.cabrank.windowTaskRows", 250_000)

# A lookup table is broadcast if its measured size does not exceed this threshold.
BROADCAST_BYTES = Setting("spark.cabrank.broadcastBytes", 64 << 20)

# Maximum number of precomputed scores sent to every task: 16 MB.
SCORE_TABLE_SIZE = Setting("spark.cabrank.scoreTableSize", 2_000_000)

# Maximum number of trees to collect. Models are sent to every task, so exceeding this raises an error.
MODEL_TREE_LIMIT = Setting("spark.cabrank.modelTrees", 100_000)

# Maximum number of query vectors to broadcast. Larger searches use tiles with this many rows per side.
VECTOR_BLOCK_ROWS = Setting("spark.cabrank.vectorBlockRows", 10_000)

# Maximum number of vectors a task holds in memory for pair lookups: about 150 MB at 384 floats each.
VECTOR_LOOKUP_ROWS = Setting("spark.cabrank.vectorLookupRows", 100_000)

# Number of vectors per partition of a stored index. An update rewrites whole partitions.
INDEX_PARTITION_ROWS = Setting("spark.cabrank.indexPartitionRows", 100_000)

# Maximum input size per micro-batch of a replayed stream, unless a single file is larger.
STREAM_BATCH_BYTES = Setting("spark.cabrank.streamBatchBytes", 16 << 30)

# Arrow batch size for clustering and indexing tasks: about 700 vectors of 384 floats.
VECTOR_BATCH_BYTES = Setting("spark.cabrank.vectorBatchBytes", 1 << 20)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size inside the block, restoring the previous setting on exit.

    Spark's default suits narrow rows. A Python worker holds several batches in memory, however it slices them.
    """
    max_bytes = VECTOR_BATCH_BYTES.of(spark)
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    if spark._jconf.arrowMaxBytesPerBatch() <= max_bytes:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(max_bytes))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_value)


def session_builder(local_cores: int | None = None) -> SparkSession.Builder:
    """Return a builder with the recommended config. The library also works with any other session.

    Without ``local_cores`` the master and the parallelism are left to ``spark-submit``.
    """
    builder = (
        SparkSession.builder.appName("cabrank")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every column expression triples the cost of building a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
    if local_cores is None:
        return builder
    return builder.master(f"local[{local_cores}]").config(
        SHUFFLE_PARTITIONS.key, str(local_cores)
    )
