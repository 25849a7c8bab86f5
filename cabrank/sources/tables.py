"""Parquet tables with atomic, idempotent writes.

Spark's own save modes are neither: a failed ``overwrite`` loses the old rows, and a retried
``append`` duplicates the new ones. Here every write is an ordinary Spark write into a new folder, and
a small JSON manifest lists the active folders and the batches they came from::

    trips/_versions/0000000002.json
    trips/_data/write=w3f9c.../pickup_month=201501/part-....parquet

Files are never deleted, so a DataFrame keeps reading the snapshot it was created from. Partition
discovery skips ``_data``: reading the table folder directly fails instead of returning stale rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit

from cabrank.operators.skew import deterministic_salt
from cabrank.sources.files import (
    PARQUET_OPTIONS,
    ConcurrentWriteError,
    VersionedDocument,
    Folder,
)
from cabrank.sources.inputs import create_local_df
from cabrank.sources.schemas import Columns, to_ddl

ROWS_PER_COMPACT_FILE = 4_000_000


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    ``partition_by`` names a non-null integer column. ``defaults`` maps optional columns to the SQL
    expression used when a write omits them; every other column is required. Every file is sorted.
    If ``ordered``, each write is also range-partitioned across its files, which costs a sampling pass.
    """

    columns: Columns
    sort_by: tuple[str, ...]
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = False

    @property
    def partition(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def deal(self, df: DataFrame, *num_files: int) -> DataFrame:
        """Repartition rows evenly across write tasks, or into ``num_files`` if given, regardless of skew."""
        if not self.ordered:
            return (
                df.repartition(*num_files)
                if num_files
                else df.hint("rebalance", *self.partition)
            )
        salted_df = df.withColumn("_tie", deterministic_salt())
        return salted_df.repartitionByRange(
            *num_files, *self.partition, *self.sort_by, "_tie"
        ).drop("_tie")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, filling in defaults, and cast them to its schema."""
        input_columns = set(df.columns)
        if missing := [
            name
            for name in self.columns
            if name not in input_columns and name not in self.defaults
        ]:
            raise ValueError(f"rows lack the required columns {missing}")
        exprs = {
            name: name if name in input_columns else self.defaults[name]
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


@dataclass(frozen=True)
class SourceBatches:
    """The source name and batch numbers that identify a write. A table commits each batch only once."""

    source: str
    numbers: Collection[int] = (0,)

    @classmethod
    def found_in(cls, df: DataFrame, source: str) -> SourceBatches:
        """Collect the distinct values of ``batch_no``, which should hold one number per insert, not per row."""
        return cls(
            source,
            [batch_no for (batch_no,) in df.select("batch_no").distinct().collect()],
        )


class Table:
    """A versioned Parquet table. Expects a single writer; a conflicting commit fails cleanly."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = f"{path}/_data"
        self._contents = VersionedDocument(spark, f"{path}/_versions")

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate its schema against the layout."""
        manifest = self._contents.read()
        if not manifest:
            self._publish(0, [])
        elif manifest["columns"] != dict(self.layout.columns):
            raise ValueError(
                f"{self.path} already holds a table with the columns {manifest['columns']}"
            )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        return self._read(_prune_partitions(self._folders(), partitions))

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._contents.version()

    def properties(self) -> dict:
        """Return the table properties, as last updated by ``rewrite``."""
        return self._contents.read().get("properties", {})

    def is_written(self) -> bool:
        """Return whether the table has any data folder."""
        return bool(self._folders())

    def appended(self, after: int, until: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if there was no append."""
        manifests = (
            self._contents.read(version) for version in range(after + 1, until + 1)
        )
        folders = [folder for manifest in manifests for folder in manifest["appended"]]
        return self._read(folders) if folders else None

    def partitions(self) -> list[int]:
        """Return the values of the non-empty partitions, in ascending order."""
        return sorted({_parse_partition_value(folder) for folder in self._folders()})

    def loaded(self, source: str) -> set[int]:
        """Return the committed batch numbers for ``source``."""
        return {
            batch_no
            for first, last in self._runs(source)
            for batch_no in range(first, last + 1)
        }

    def holds(self, batches: SourceBatches | None) -> bool:
        return batches is not None and len(
            _filter_in_ranges(batches.numbers, self._runs(batches.source))
        ) == len(batches.numbers)

    def news_from(
        self, upstream: Table, source: str
    ) -> tuple[DataFrame, SourceBatches] | None:
        """Return the rows appended to ``upstream`` since the last sync and the batches to commit them as, or None."""
        synced_version = max((last for _, last in self._runs(source)), default=0)
        current_version = upstream.version()
        new_df = upstream.appended(synced_version, current_version)
        return (
            None
            if new_df is None
            else (
                new_df,
                SourceBatches(source, range(synced_version + 1, current_version + 1)),
            )
        )

    def append(self, df: DataFrame, batches: SourceBatches | None = None) -> DataFrame:
        """Append rows unless their batches are already committed. Return the appended rows as stored."""
        if self.holds(batches):
            return self._read([])
        new_folders = self._write(df)
        version = self.version()
        self._publish(
            version, self._folders(version) + new_folders, batches, appended=new_folders
        )
        return self._read(new_folders)

    def append_missing(self, df: DataFrame, batches: SourceBatches) -> None:
        """Append, in one commit, the rows whose ``batch_no`` is in ``batches`` and not yet committed."""
        if missing := sorted(set(batches.numbers) - self.loaded(batches.source)):
            self.append(
                df.filter(df["batch_no"].isin(missing)),
                SourceBatches(batches.source, missing),
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
        batches: SourceBatches | None = None,
        properties: Mapping[str, object] | None = None,
        dealt: bool = False,
    ) -> None:
        """Overwrite the table, or the given partitions, with ``transform`` applied to the existing rows.

        ``properties`` are committed atomically with the rows. Set ``dealt`` if ``transform`` already
        repartitions the rows as the layout would.
        """
        if self.holds(batches):
            return
        version = self.version()
        current_folders = self._folders(version)
        replaced_folders = _prune_partitions(current_folders, partitions)
        new_folders = self._write(transform(self._read(replaced_folders)), dealt)
        if _prune_partitions(new_folders, partitions) != new_folders:
            raise ValueError(
                f"new rows lie outside the partitions {sorted(partitions)} being replaced"
            )
        self._publish(
            version,
            sorted(set(current_folders) - set(replaced_folders)) + new_folders,
            batches,
            properties=properties,
        )

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the table, or the given partitions, with ``df``."""
        self.rewrite(lambda _: df, partitions)

    def compact(self, rows_per_file: int = ROWS_PER_COMPACT_FILE) -> None:
        """Compact the small, overlapping files produced by appends.

        Only partitions that span several writes, or that have too many files, are rewritten.
        """
        if not self.layout.partition_by:
            self.rewrite(lambda df: df)
            return
        write_counts = Counter(map(_parse_partition_value, self._folders()))
        file_counts = Counter(
            _parse_partition_value(file.rpartition("/")[0])
            for file in self.read().inputFiles()
        )
        row_counts = self.read().groupBy(self.layout.partition_by).count().collect()
        target_files = {
            value: math.ceil(row_count / rows_per_file)
            for value, row_count in row_counts
        }
        fragmented = [
            value
            for value in sorted(target_files)
            if write_counts[value] > 1 or file_counts[value] > target_files[value]
        ]

        def repartition_fragmented(df: DataFrame) -> DataFrame:
            partition_col = df[self.layout.partition_by]
            dfs = [
                self.layout.deal(df.filter(partition_col == value), target_files[value])
                for value in fragmented
                if target_files[value] > 1
            ]
            # Spark runs a union of single-partition DataFrames as one task, which would then sort all of them.
            if single_file_partitions := [
                value for value in fragmented if target_files[value] == 1
            ]:
                partition_id = (
                    array_position(lit(single_file_partitions), partition_col) - 1
                ).cast("int")
                dfs.append(
                    df.filter(
                        partition_col.isin(single_file_partitions)
                    ).repartitionById(len(single_file_partitions), partition_id)
                )
            return reduce(DataFrame.union, dfs)

        if fragmented:
            self.rewrite(repartition_fragmented, fragmented, dealt=True)

    def clear(self, version: int) -> None:
        """Truncate the table, provided ``version`` is still current. The record of committed batches is kept."""
        self._publish(version, [])

    def unused_folders(self) -> list[str]:
        """List the folders of replaced, failed or in-progress writes, for use by a retention job."""
        active_writes = {folder.split("/")[0] for folder in self._folders()}
        return [
            f"{self._data}/{name}"
            for name in Folder(self.spark, self._data).names()
            if name not in active_writes
        ]

    def _runs(self, source: str) -> list[list[int]]:
        return self._contents.read().get("batches", {}).get(source, [])

    def _folders(self, version: int | None = None) -> list[str]:
        return self._contents.read(version).get("folders", [])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.layout.columns)
        reader = self.spark.read.schema(to_ddl(self.layout.columns)).option(
            "basePath", self._data
        )
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).drop(
            "write"
        )

    def _write(self, df: DataFrame, dealt: bool = False) -> list[str]:
        write_folder = f"write=w{uuid4().hex}"
        partition_columns = self.layout.partition
        df = self.layout.conform(df)
        sorted_df = (df if dealt else self.layout.deal(df)).sortWithinPartitions(
            *partition_columns, *self.layout.sort_by
        )
        sorted_df.write.options(**PARQUET_OPTIONS).parquet(
            f"{self._data}/{write_folder}", partitionBy=partition_columns
        )
        if not partition_columns:
            return [write_folder]
        children = Folder(self.spark, f"{self._data}/{write_folder}").names()
        folders = [f"{write_folder}/{child}" for child in children if "=" in child]
        if any(folder.endswith("__HIVE_DEFAULT_PARTITION__") for folder in folders):
            raise ValueError(f"{self.layout.partition_by} is null in some rows")
        return folders

    def _publish(
        self,
        version: int,
        folders: list[str],
        batches: SourceBatches | None = None,
        appended: Sequence[str] = (),
        properties: Mapping[str, object] | None = None,
    ) -> None:
        manifest = {"batches": {}, "properties": {}} | self._contents.read(version)
        if batches is not None:
            committed_ranges = manifest["batches"].get(batches.source, [])
            if duplicates := _filter_in_ranges(batches.numbers, committed_ranges):
                raise ConcurrentWriteError(
                    f"{self.path} already holds {batches.source} {duplicates}"
                )
            manifest["batches"][batches.source] = _merge_ranges(
                [*committed_ranges, *([n, n] for n in batches.numbers)]
            )
        manifest["properties"] |= properties or {}
        manifest |= {
            "columns": dict(self.layout.columns),
            "folders": folders,
            "appended": appended,
        }
        self._contents.write(manifest, after=version)


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent inclusive batch ranges, so a long-running stream needs only one entry."""
    merged = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _filter_in_ranges(numbers: Iterable[int], ranges: list[list[int]]) -> list[int]:
    return [
        number
        for number in numbers
        if any(first <= number <= last for first, last in ranges)
    ]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _prune_partitions(
    folders: list[str], partitions: Collection[int] | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_values = set(partitions)
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
