"""Small-file I/O and scratch space on any file system accessible to Spark."""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cabrank.session import SHUFFLE_PARTITIONS

# Row groups are the unit of input splits and data skipping. Parquet's 128 MB default is too coarse for both.
PARQUET_OPTIONS = {"parquet.block.size": str(16 << 20)}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the operation is safe to retry."""


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file rather than a directory."""
        return self._files.isFile(self._child(name))

    def create(self) -> str:
        """Create the directory if needed and return its ``location``."""
        self._files.mkdirs(self._child(""))
        return self.location()

    def location(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._child("")).toString()

    def names(self) -> list[str]:
        """List the names of the immediate files and subdirectories."""
        if not self.has(""):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(""))
        )

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )


class VersionedDocument:
    """A JSON document stored as numbered, immutable versions. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:010d}.json"

    def version(self) -> int:
        """Return the current version, or 0 if there is none. Versions are contiguous, which allows binary search."""
        low, high = 0, 1
        while self._folder.has(self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._file(mid)) else (low, mid)
        return low

    def location(self, version: int) -> str:
        return f"{self._folder.path}/{self._file(version)}"

    def read(self, version: int | None = None) -> dict:
        """Read the given version, defaulting to the current one. Version 0 is empty."""
        version = self.version() if version is None else version
        return json.loads(self._folder.read(self._file(version))) if version else {}

    def write(self, value: dict, after: int | None = None) -> None:
        """Write a new version. If ``after`` is given, fail unless it is still the current version."""
        after = self.version() if after is None else after
        self._folder.publish(self._file(after + 1), json.dumps(value).encode())


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that unset. It gets a new folder that lasts until the program ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="cabrank-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cabrank-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed once and survives executor loss.

    Unlike with ``checkpoint()``, the copy is columnar and Spark has accurate size statistics for it.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a DataFrame's input files."""
    files = df.sparkSession.read.format("binaryFile").load(
        [unquote(path) for path in df.inputFiles()]
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def get_or_create_bucketed(df: DataFrame, key: str, path: str) -> DataFrame:
    """Return a bucketed, sorted copy of ``df`` stored at ``path``, so that joins on ``key`` need not shuffle it.

    ``df`` is computed only if no earlier call has stored it there. Spark keeps bucketing metadata only in
    its catalog, so the files are briefly registered as an external table; dropping it does not delete them.
    """
    spark = df.sparkSession
    table_name = f"cabrank_{uuid4().hex}"
    manifest = VersionedDocument(spark, path)
    if not manifest.version():
        num_buckets = SHUFFLE_PARTITIONS.of(spark)
        table_path = f"{Folder(spark, path).create()}/{table_name}"
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=table_path)
        manifest.write({"buckets": num_buckets, "folder": table_name})
    else:
        metadata = manifest.read()
        location = f"{Folder(spark, path).create()}/{metadata['folder']}".replace(
            "'", r"\'"
        )
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata['buckets']} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
