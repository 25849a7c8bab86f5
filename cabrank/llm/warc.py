"""Write web pages as WARC archives and read archives of any size in parallel.

An archive is a sequence of gzip members, one per record. The reader splits each file into byte ranges.
Each task scans its range for the gzip magic bytes, validates candidates by decoding them, and reads the
records that start in that range (see ``warc_records``). This makes files splittable without an index.

Tasks access files through ``pyarrow.fs``, which supports local and mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabrank.llm import warc_records
from cabrank.llm.arrays import split_batches
from cabrank.llm.staging import broadcast_or_salted_join, workspace
from cabrank.sources.files import Folder

_PAGE_URN_PREFIX = "urn:cabrank:page:"
_BATCH_BYTES = 4 << 20

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new or empty folder and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response`` and its duplicates as ``revisit`` records that refer to it. The pages are not shuffled as long
    as the table of duplicate payloads is small enough to broadcast.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Control characters and spaces
    in URLs are percent-encoded. Fully duplicate rows are written again unchanged, and a row without an id is
    always a response. Each task writes one temporary file and renames it on completion.
    """
    spark = pages.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    output_uri = output_folder.create()
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches(batches, "payload", _BATCH_BYTES)
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        temp_path = f"{path}/_draft-{uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                archive.write(_encode_page_record(warc_date, **row))
                record_count += 1
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", sha2("payload", 256))
    by_hash = payloads.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    with workspace(spark) as stage:
        joined = broadcast_or_salted_join(
            payloads, stage(duplicates.drop("pages")), ["content"]
        ).drop("content")
        return (
            joined.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under a folder, using about one task per ``split_bytes``.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``, ``payload``
    (without HTTP headers), ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1). For a revisit record, the last
    two describe the referenced payload. A corrupt archive raises an error instead of silently dropping records.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path", "length").where("length > 0")
    split_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(split_offsets))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(split["path"])
            with fs.open_input_file(path) as archive:
                start, file_size = split["start"], split["length"]
                for record in warc_records.read_records_in_range(
                    archive, file_size, start, start + split_bytes
                ):
                    rows.append(_record_to_row(split["path"], record))
                    if (
                        batch_bytes := batch_bytes
                        + len(record.block)
                        + record.end
                        - record.offset
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    count, size = splits.agg(
        F.count("*"), F.sum(least(col("length") - col("start"), lit(split_bytes)))
    ).first()
    n_tasks = min(
        count,
        max(
            (size or 0) // max(split_bytes, _BATCH_BYTES),
            2 * spark.sparkContext.defaultParallelism,
        ),
    )
    return splits.repartition(max(n_tasks, 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``, or return null for any other id."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _payload_digest(payload)
    is_revisit = page_id is not None and original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>"
            if page_id is None
            else f"<{_PAGE_URN_PREFIX}{page_id}:{digest}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = f"<{_PAGE_URN_PREFIX}{original}:{digest}>"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_records.encode(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )


def _record_to_row(file_path: str, record: warc_records.WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        warc_records.parse_message(record.block) if is_http else ({}, record.block)
    )
    if headers["warc-type"] == "revisit":
        size = (
            int(content_length)
            if (content_length := http_headers.get("content-length", "")).isdecimal()
            else None
        )
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "file": file_path,
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
