"""A persistent index for approximate cosine search, with vectors grouped into cells around k-means centroids.

A search *probes* the cells whose centroids are nearest to the query and ranks their vectors exactly,
so it can miss a neighbour but never reports a wrong distance. This is the inverted file (IVF) of Jégou,
Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (IEEE TPAMI, 2011), without
quantization. Unlike a graph index, it is a plain table that Spark builds and scans in parallel.

Changed vectors are scattered over all cells, so they are staged in a change table and merged on read.
The main table is compacted only once the changes make up a substantial fraction of the index.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
)

from cabrank.functions.vectors import DIMENSIONS, is_valid_vector
from cabrank.operators import clustering
from cabrank.operators.matrices import (
    to_normalized_matrix,
    pack,
    pieces,
    piecewise,
    rowwise_dot,
    normalize_rows,
)
from cabrank.operators.probing import CellProber
from cabrank.operators.search import DEFAULT_NEIGHBOURS, find_nearest_neighbours
from cabrank.operators.shards import Shards
from cabrank.operators.skew import join_dimension, with_bloom_filter_flag, top_k_per_key
from cabrank.session import INDEX_PARTITION_ROWS, short_batches
from cabrank.sources.files import VersionedDocument, Folder, materialize
from cabrank.sources.schemas import to_ddl
from cabrank.sources.tables import Layout, Table

log = logging.getLogger(__name__)

# Centroids are broadcast to every task. This many take 50 MB at 384 doubles each.
MAX_CELLS = 16_384

# The effort at which every cell is probed.
EXHAUSTIVE = math.inf

# Pending changes are compacted into the main table when they exceed this fraction of the items.
_COMPACTION_THRESHOLD = 0.5

# An entry's distance from its centroid is stored in fixed point at this scale, so that sums are exact.
_OFFSET_SCALE = 1_000_000

# ``digest`` is a hash of label and vector, used to detect changes without comparing vectors.
_COLUMNS = {
    "item_id": "bigint",
    "label": "string",
    "digest": "bigint",
    "vector": "binary",
    "offset": "int",
    "cell": "int",
    "cell_range": "int",
}


@dataclass
class IndexMetadata:
    """Metadata stored alongside an index's centroids and entries.

    ``source`` identifies the version of the items that the index reflects, as passed to ``build`` or ``sync``.
    """

    dimensions: int
    skipped_items: int
    cells_per_range: int
    source: str | None = None
    centres_file: str = field(default_factory=lambda: f"centres-{uuid4().hex}.npy")
    cell_sizes: list[int] = field(default_factory=list)
    spread: float = 0.0


class VectorIndex:
    """An IVF index stored at a path. Items have an ``item_id``, a ``vector`` and a ``label`` to filter on."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metadata: IndexMetadata,
        centroids: np.ndarray,
    ):
        self.spark = spark
        self.path = path
        self.info = metadata
        self.table = Table(
            spark,
            f"{path}/entries",
            Layout(_COLUMNS, ("cell", "item_id"), "cell_range"),
        )
        self.changes = Table(
            spark, f"{path}/changes", Layout(_COLUMNS, ("cell", "item_id"))
        )
        self.centres = centroids
        self._shared_centres = spark.sparkContext.broadcast(centroids)

    def __len__(self) -> int:
        return sum(self.info.cell_sizes)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return VersionedDocument(spark, f"{path}/info").version() > 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VectorIndex:
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"there is no vector index at {path}")
        metadata = IndexMetadata(**VersionedDocument(spark, f"{path}/info").read())
        return cls(
            spark,
            path,
            metadata,
            np.load(io.BytesIO(Folder(spark, path).read(metadata.centres_file))),
        )

    @classmethod
    def of(
        cls, items: DataFrame, source: str, path: str, dimensions: int = DIMENSIONS
    ) -> VectorIndex:
        """Return the index for the items at version ``source``, building it if missing and syncing it if stale."""
        if not cls.exists(items.sparkSession, path):
            return cls.build(items, path, dimensions, source=source)
        index = cls.open(items.sparkSession, path)
        if index.info.dimensions != dimensions:
            raise ValueError(
                f"{path} indexes vectors of {index.info.dimensions} values, not {dimensions}"
            )
        if index.info.source != source:
            index.sync(items, source)
        return index

    @classmethod
    def build(
        cls,
        items: DataFrame,
        path: str,
        dimensions: int = DIMENSIONS,
        max_cells: int = MAX_CELLS,
        seed: int = 42,
        source: str | None = None,
    ) -> VectorIndex:
        """Index the items that have a valid vector, fitting the centroids on all of them.

        Rows that share an ``item_id`` must be exact duplicates.
        """
        spark = items.sparkSession
        if cls.exists(spark, path):
            raise FileExistsError(
                f"{path} already holds an index; update it, or build in a new place"
            )
        is_valid = is_valid_vector("vector", dimensions)
        item_validity = items.groupBy("item_id").agg(bool_or(is_valid).alias("usable"))
        valid_count, skipped_count = item_validity.selectExpr(
            "count_if(usable)", "count_if(NOT usable)"
        ).first()
        items = items.filter(is_valid)

        num_cells = min(
            math.ceil(4 * math.sqrt(valid_count)), math.ceil(valid_count / 8), max_cells
        )
        with clustering.UnitVectorCache(items, seed) as vectors:
            centroids = (
                vectors.fit(vectors.draw(num_cells))
                if valid_count
                else np.eye(1, dimensions)
            )

        cells_per_range = max(
            INDEX_PARTITION_ROWS.of(spark) * len(centroids) // max(valid_count, 1), 1
        )
        index = cls(
            spark,
            path,
            IndexMetadata(dimensions, skipped_count, cells_per_range, source),
            centroids,
        )
        index._save_centres()
        with short_batches(spark):
            index.table.replace(index._placed(items.dropDuplicates(["item_id"])))
        index._save_info()
        log.info(
            "indexed %d vectors in %d cells; skipped %d items",
            valid_count,
            len(centroids),
            skipped_count,
        )
        return index

    def entries(self) -> DataFrame:
        """Return a snapshot of the current entries, unaffected by later changes."""
        if not self.changes.is_written():
            return self.table.read()
        changes = self.changes.read()
        return _upsert_entries(self.table.read(), changes).filter("vector IS NOT NULL")

    def update(self, items: DataFrame) -> None:
        """Upsert distinct items using the existing centroids. Items without a valid vector are deleted."""
        is_valid = is_valid_vector("vector", self.info.dimensions)
        self._change(items.filter(is_valid), items.filter(~is_valid).select("item_id"))
        self._save_info()

    def sync(self, items: DataFrame, source: str | None = None) -> None:
        """Sync the index to hold exactly the given items that have a valid vector. Only changed vectors are upserted."""
        valid_items = _with_digest(
            items.filter(is_valid_vector("vector", self.info.dimensions))
        )
        new_digests = valid_items.select(
            "item_id", col("digest").alias("new")
        ).distinct()
        joined = (
            self.entries()
            .select("item_id", "digest")
            .join(new_digests, "item_id", "full")
        )
        changed = materialize(joined.filter("NOT digest <=> new"))
        candidates = (
            with_bloom_filter_flag(valid_items, changed, ["item_id"], "likely")
            .filter("likely")
            .dropDuplicates(["item_id"])
        )
        self._change(
            candidates.join(changed, "item_id", "left_semi"),
            changed.filter("new IS NULL").select("item_id"),
        )
        self.info.source = source
        self._save_info()

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NEIGHBOURS,
        effort: Column | float = 1.0,
        count_matches: bool = False,
    ) -> DataFrame:
        """Run ``find_nearest_neighbours`` against the index for the queries that have a valid vector.

        ``effort`` scales how many cells a query probes: 0 is cheapest and ``EXHAUSTIVE`` is exact.
        """
        valid_queries = queries.filter(is_valid_vector("vector", self.info.dimensions))
        return find_nearest_neighbours(
            self._with_cells(valid_queries, k, effort),
            self.entries(),
            k,
            count_matches,
            self._in_cells,
        )

    def neighbours(self, k: int = DEFAULT_NEIGHBOURS, effort: float = 1.0) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of every item (as ``query_id``), excluding itself."""
        entries = self.entries()
        # Identical vectors tie on distance, so only those with the lowest ids can be returned as neighbours.
        frequent_digests = (
            entries.groupBy("digest").count().filter(col("count") > k + 1)
        )
        flagged = with_bloom_filter_flag(
            entries, frequent_digests, ["digest"], "crowded"
        )
        capped_duplicates = top_k_per_key(
            flagged.filter("crowded"), ["digest", "vector"], ["item_id"], k + 1
        ).drop("rank")
        queries = self._with_cells(
            entries.selectExpr("item_id AS query_id", "vector"), k + 1, effort
        )
        candidates = find_nearest_neighbours(
            queries, flagged.filter("NOT crowded").union(capped_duplicates), k + 1
        )
        return top_k_per_key(
            candidates.filter("item_id != query_id"),
            ["query_id"],
            ["distance", "item_id"],
            k,
        )

    def describe(self) -> DataFrame:
        """Return each item's ``cell`` and its ``centre_distance`` from the mean direction of that cell's items."""
        cell_means = self.spark.sparkContext.broadcast(
            self._cell_means() if len(self) else self.centres
        )

        @arrow_udf("double")
        @piecewise
        def cosine_distance(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            return pa.array(
                np.abs(
                    1.0
                    - rowwise_dot(
                        to_normalized_matrix(vectors),
                        cell_means.value[cells.to_numpy()],
                    )
                )
            )

        assignments = self.entries().select(
            "item_id",
            "cell",
            cosine_distance("vector", "cell").alias("centre_distance"),
        )
        with short_batches(self.spark):
            return materialize(assignments)

    def _cell_means(self) -> np.ndarray:
        def compute_partial_sums(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return clustering.sum_by_cell(
                to_normalized_matrix(rows["vector"]), rows["cell"].to_numpy()
            )

        with Shards(
            self.entries().select("vector", "cell"), compute_partial_sums
        ) as shards:
            return normalize_rows(shards.sum_rows(tuple, self.centres.shape))

    def _placed(self, items: DataFrame) -> DataFrame:
        """Convert items to index entries, assigning each to the cell of its nearest centroid."""
        centroids = self._shared_centres
        cells_per_range = self.info.cells_per_range

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *passthrough_cols, vectors in (
                batch.columns for batch in pieces(batches)
            ):
                unit_vectors = to_normalized_matrix(vectors)
                cells = clustering.find_nearest_cells(
                    unit_vectors, centroids.value
                ).astype(np.int32)
                offsets = np.rint(
                    (1.0 - rowwise_dot(unit_vectors, centroids.value[cells]))
                    * _OFFSET_SCALE
                ).astype(np.int32)
                yield pa.record_batch(
                    [
                        *passthrough_cols,
                        pack(vectors),
                        offsets,
                        cells,
                        cells // cells_per_range,
                    ],
                    list(_COLUMNS),
                )

        return _with_digest(items).mapInArrow(assign_cells, to_ddl(_COLUMNS))

    def _change(self, items: DataFrame, deleted_ids: DataFrame) -> None:
        """Record upserts and deletes, compacting if needed. Deletes are tombstones: entries with a null vector."""
        with short_batches(self.spark):
            new_changes = materialize(
                self._placed(items).unionByName(deleted_ids, allowMissingColumns=True)
            )
        self.changes.rewrite(lambda pending: _upsert_entries(pending, new_changes))
        version = self.changes.version()
        if self.changes.read().count() > _COMPACTION_THRESHOLD * len(self):
            self.table.replace(self.entries())
            self.changes.clear(version)

    def _in_cells(self, cells: list[int]) -> Column:
        ranges = {cell // self.info.cells_per_range for cell in cells}
        ranges_sql, cells_sql = (
            ", ".join(map(str, values)) or "NULL" for values in (ranges, cells)
        )
        return expr(f"cell_range IN ({ranges_sql}) AND cell IN ({cells_sql})")

    def _with_cells(
        self, queries: DataFrame, k: int, effort: Column | float
    ) -> DataFrame:
        prober = CellProber(
            self._shared_centres, np.array(self.info.cell_sizes), self.info.spread
        )
        if "label" not in queries.columns:
            return queries.withColumn("cells", prober.cells(k, "vector", lit(effort)))
        # Each label's collected list is bounded, with at most one element per cell.
        cell_counts = self.entries().groupBy("label", "cell").count()
        cell_counts_by_label = cell_counts.groupBy("label").agg(
            collect_list(struct("cell", "count")).alias("_sizes")
        )
        matchable_queries = join_dimension(
            queries, cell_counts_by_label, ["label"]
        ).filter("label IS NULL OR _sizes IS NOT NULL")
        return matchable_queries.withColumn(
            "cells", prober.cells(k, "vector", lit(effort), "_sizes")
        )

    def _save_centres(self) -> None:
        buffer = io.BytesIO()
        np.save(buffer, self.centres)
        Folder(self.spark, self.path).publish(self.info.centres_file, buffer.getvalue())

    def _save_info(self) -> None:
        """Recompute cell statistics over all entries and write the index metadata."""
        cell_stats = (
            self.entries()
            .groupBy("cell")
            .agg(count("*").alias("size"), F.sum("offset").alias("offsets"))
        )
        stats_by_cell = {row.cell: row for row in cell_stats.collect()}
        self.info.cell_sizes = [
            stats_by_cell[cell].size if cell in stats_by_cell else 0
            for cell in range(len(self.centres))
        ]
        self.info.spread = (
            sum(row.offsets for row in stats_by_cell.values())
            / _OFFSET_SCALE
            / max(len(self), 1)
        )
        VersionedDocument(self.spark, f"{self.path}/info").write(asdict(self.info))


def _with_digest(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        "bigint(item_id)",
        "string(label)",
        "xxhash64(string(label), vector) AS digest",
        "vector",
    )


def _upsert_entries(entries: DataFrame, updates: DataFrame) -> DataFrame:
    return entries.join(updates.select("item_id"), "item_id", "left_anti").unionByName(
        updates
    )
