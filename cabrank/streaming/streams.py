"""Structured Streaming helpers: read inputs as streams and write them to a sink exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabrank.operators.skew import estimate_size_bytes
from cabrank.session import STREAM_BATCH_BYTES
from cabrank.sources.files import PARQUET_OPTIONS, VersionedDocument, Folder
from cabrank.sources.schemas import INPUTS, to_ddl
from cabrank.sources.tables import SourceBatches

# A sink writes one micro-batch. It must be idempotent, as the same batch can be delivered again.
Sink = Callable[[DataFrame, SourceBatches], object]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(INPUTS[table]))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame, sink: Sink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes to ``sink``.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all
    available data and stops.

    After a restart Spark redelivers the last batch with the same batch id, which the sink's tables
    use to detect the duplicate. Batch ids are scoped by the checkpoint's query id, because a new
    checkpoint restarts them at zero.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, SourceBatches(f"stream-{query_id or checkpoint}", [batch_id]))

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    sink: Sink,
    state_dir: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> None:
    """Stream ``columns`` of an input table to a sink in about ``batches`` micro-batches (more for large inputs).

    A directory is read in place, so later calls also pick up new files. A single-file input is static,
    and is copied into smaller files because a micro-batch consists of whole files.
    ``state_dir`` stores those files and the checkpoint, so a second call resumes where the first stopped.
    """
    source_metadata = VersionedDocument(spark, f"{state_dir}/source")
    if not source_metadata.version():
        source_path = f"{data_dir}/{table}.parquet"
        df = (
            spark.read.schema(to_ddl(INPUTS[table]))
            .parquet(source_path)
            .select(*columns)
        )
        if Folder(spark, data_dir).has_file(f"{table}.parquet"):
            source_path = f"{state_dir}/pieces-{uuid4().hex}"
            df.write.options(
                maxRecordsPerFile=math.ceil(df.count() / batches), **PARQUET_OPTIONS
            ).parquet(source_path)
        source_metadata.write({"folder": source_path})
    source_path = source_metadata.read()["folder"]
    size_bytes = estimate_size_bytes(
        spark.read.schema(to_ddl(INPUTS[table])).parquet(source_path)
    )
    # Allow half a batch of headroom so that uneven file sizes don't cause an extra micro-batch.
    bytes_per_batch = min(
        math.ceil(size_bytes / (batches - 0.5)), STREAM_BATCH_BYTES.of(spark)
    )
    stream = read_parquet_stream(spark, source_path, table, bytes_per_batch).select(
        *columns
    )
    start(stream, sink, f"{state_dir}/checkpoint").awaitTermination()
