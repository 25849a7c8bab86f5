"""Vectors staged in shared scratch space, from which each task reads only the groups it needs.

When many tasks need the same vector, a shuffle writes one copy per task. Staging writes it only once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabrank.operators.matrices import pack
from cabrank.sources.files import Folder, new_scratch_path

log = logging.getLogger(__name__)

# A row group is both the smallest unit a task can read and the most it decodes at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class VectorFiles:
    """Parquet files with a packed ``vector`` column, each sorted by its first column, the group ID."""

    paths: Sequence[str]

    @staticmethod
    def available(spark: SparkSession) -> bool:
        """Return whether Arrow can open the scratch file system."""
        location = Folder(spark, new_scratch_path(spark, "vectors")).location()
        try:
            FileSystem.from_uri(quote(location, safe=":/@"))
        except (pa.ArrowException, OSError) as error:
            log.warning(
                "vectors will be shuffled, which takes far more disk, as Arrow reports: %s",
                error,
            )
            return False
        return True

    @classmethod
    def write(cls, df: DataFrame, group_col: str) -> VectorFiles:
        """Write rows clustered by ``group_col``, which must be a non-null integer column."""
        if dict(df.dtypes)["vector"] != "binary":
            df = df.withColumn("vector", arrow_udf(pack, "binary")("vector"))
        df, path = df.select(group_col, *df.drop(group_col).columns), new_scratch_path(
            df.sparkSession, "vectors"
        )
        df.hint("rebalance", group_col).sortWithinPartitions(group_col).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(
            sorted(df.sparkSession.read.schema(df.schema).parquet(path).inputFiles())
        )

    def read(self, group_ids: Sequence[int]) -> Iterator[pa.RecordBatch]:
        """Yield the rows of the given groups as record batches. Runs inside a Spark task."""
        group_ids = np.unique(group_ids)
        for path in self.paths:
            filesystem, file_path = FileSystem.from_uri(path)
            with pq.ParquetFile(file_path, filesystem=filesystem) as file:
                for row_group in range(file.num_row_groups):
                    stats = file.metadata.row_group(row_group).column(0).statistics
                    if group_ids.searchsorted(stats.min) < group_ids.searchsorted(
                        stats.max, "right"
                    ):
                        table = file.read_row_group(row_group, use_threads=False)
                        mask = np.isin(table[0].to_numpy(), group_ids)
                        yield from (
                            table if mask.all() else table.filter(mask)
                        ).to_batches()
