"""The zone table and the approximate nearest-neighbour index kept in sync with it.

Vector deliveries touch arbitrary zones, so merging each small batch would rewrite the whole table
every time. Instead they are appended to a pending table, merged on read, and compacted into the
main table once they reach a set fraction of its size.

Vectors belong to an *embedding space*. Directory changes and deliveries keep the space and update its
index, if one exists. Replacing all vectors creates a new space, whose index is built lazily on first use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import is_dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cabrank.functions.vectors import DIMENSIONS
from cabrank.operators import zones
from cabrank.operators.embedding import Encoder
from cabrank.operators.skew import estimate_size_bytes
from cabrank.operators.vector_index import VectorIndex
from cabrank.operators.zone_search import to_search_items
from cabrank.sources.schemas import VECTOR_FEED, ZONE_RECORD, ZONES
from cabrank.sources.tables import SourceBatches, Layout, Table

# Pending deliveries are compacted once their files exceed this fraction of the main table's size.
_COMPACTION_THRESHOLD = 0.5

# Each zone records the delivery ID of its vector, so that an older delivery cannot overwrite it.
_ZONES = Layout(
    {**ZONES, "delivery_id": "bigint", "encoded_at": "timestamp_ntz"},
    ("zone_id",),
    defaults={"delivery_id": "NULL", "encoded_at": "NULL"},
    ordered=True,
)


class ZoneStore:
    """Stores zones and their vectors. A failed write leaves the zones unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = Table(spark, f"{path}/current", _ZONES)
        self.pending = Table(
            spark, f"{path}/pending", Layout(VECTOR_FEED, ("zone_id",))
        )
        self.rejected = Table(
            spark,
            f"{path}/rejected",
            Layout({**VECTOR_FEED, "reason": "string"}, ("delivery_id",)),
        )

    def read(self) -> DataFrame:
        """Return the zones with their latest vectors."""
        if not self.pending.is_written():
            return self.table.read()
        # Snapshot the pending rows first: if a compaction runs between the two reads, reapplying them is a no-op.
        deliveries = self.pending.read()
        return zones.apply_deliveries(self.table.read(), deliveries)

    def is_written(self) -> bool:
        return self.table.is_written()

    def dimensions(self) -> int:
        """Return the dimensionality of the stored vectors."""
        return self.table.properties().get("dimensions", DIMENSIONS)

    def is_embedded_by(self, encoder: Encoder) -> bool:
        """Return whether all vectors are unchanged since ``embed`` generated them with this encoder."""
        return (
            self.table.properties().get("encoder") == _get_encoder_id(encoder)
            and not self.pending.is_written()
        )

    def index(self) -> VectorIndex:
        """Return the index of the current zones, building or updating it first if it is missing or stale."""
        source_version = f"{self.table.version()}+{self.pending.version()}"
        return VectorIndex.of(
            to_search_items(self.read()),
            source_version,
            self._index_path(),
            self.dimensions(),
        )

    def replace(self, df: DataFrame, dimensions: int = DIMENSIONS) -> None:
        """Overwrite all zones and their vectors with ``df``."""
        self.fold()
        self.table.rewrite(lambda _: df, properties=_new_embedding_space(dimensions))

    def embed(self, encoder: Encoder) -> None:
        """Set every zone's vector to the embedding of its description."""
        self._renew(
            lambda df: zones.with_text_vectors(df, encoder),
            _new_embedding_space(DIMENSIONS, _get_encoder_id(encoder)),
        )

    def draw_fallback_vectors(self, seed: int) -> None:
        """Assign every zone a random vector, clustered by borough."""
        self._renew(
            lambda df: zones.with_fallback_vectors(df, seed),
            _new_embedding_space(zones.FALLBACK_DIMENSIONS),
        )

    def apply_directory(self, directory: DataFrame) -> DataFrame:
        """Merge in directory entries, resetting vectors whose text changed. Return each zone's ``outcome``."""
        self.fold()
        merged_df = zones.apply_directory(self.table.read(), directory)
        self._amend(lambda _: merged_df)
        self._update_index()
        return merged_df.select("zone_id", "outcome")

    def merge_vectors(self, deliveries: DataFrame) -> None:
        """Quarantine invalid deliveries, then rewrite the table with the valid ones applied."""
        rejected_df = zones.get_rejected_deliveries(self.table.read(), deliveries)
        self.rejected.append(
            rejected_df.join(self.rejected.read(), "delivery_id", "left_anti")
        )
        self.fold()
        self._amend(lambda df: zones.apply_deliveries(df, deliveries))
        self._update_index()

    def upsert_vectors(self, deliveries: DataFrame, batches: SourceBatches) -> None:
        """Upsert the latest valid delivery for each zone, regardless of arrival order."""
        self.pending.append(zones.get_latest_deliveries(deliveries), batches)
        if estimate_size_bytes(
            self.pending.read()
        ) > _COMPACTION_THRESHOLD * estimate_size_bytes(self.table.read()):
            self.fold()
        self._update_index()

    def fold(self) -> None:
        """Compact the pending deliveries into the main table."""
        version = self.pending.version()
        if self.pending.is_written():
            self._amend(lambda df: zones.apply_deliveries(df, self.pending.read()))
            self.pending.clear(version)

    def _renew(
        self, with_vectors: Callable[[DataFrame], DataFrame], embedding_space: dict
    ) -> None:
        """Regenerate all vectors, range-partitioning first so that each is computed once and never shuffled."""

        def regenerate_vectors(df: DataFrame) -> DataFrame:
            return with_vectors(
                zones.deduplicate_zones(df.select(*ZONE_RECORD)).repartitionByRange(
                    "zone_id"
                )
            )

        self.fold()
        self.table.rewrite(regenerate_vectors, properties=embedding_space, dealt=True)

    def _amend(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        self.table.rewrite(transform, properties={"encoder": None})

    def _index_path(self) -> str:
        return f"{self.path}/index-{self.table.properties().get('space', 'first')}"

    def _update_index(self) -> None:
        if VectorIndex.exists(self.spark, self._index_path()):
            self.index()


def _new_embedding_space(dimensions: int, encoder_id: str | None = None) -> dict:
    return {"space": uuid4().hex, "dimensions": dimensions, "encoder": encoder_id}


def _get_encoder_id(encoder: Encoder) -> str:
    """Return a dataclass's repr, a top-level function's qualified name, or else a random ID that never matches."""
    if is_dataclass(encoder):
        return repr(encoder)
    name = getattr(encoder, "__qualname__", "<unnamed>")
    return uuid4().hex if "<" in name else f"{encoder.__module__}.{name}"
