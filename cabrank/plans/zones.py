"""Jobs that load zones and generate and validate their embeddings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, count, isnull, lit, posexplode, size

from cabrank.functions.numbers import to_indicator
from cabrank.functions.vectors import (
    all_finite,
    is_valid_vector,
    unit_vector,
    zero_vector,
)
from cabrank.operators import zones
from cabrank.operators.embedding import Encoder, WordHashEncoder, embed
from cabrank.operators.skew import ensure_parallelism
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.schemas import ZONE_RECORD
from cabrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def warehouse_with_zones(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None
) -> Warehouse:
    """Open a warehouse, seeding its zone table from the input zones if it has never been written."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.zones.is_written():
        warehouse.zones.replace(read_input(spark, data_dir, "zones"))
    return warehouse


def zone_load(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the zone table with the latest feed entry for each zone, using zero vectors as placeholders."""
    table = Warehouse(spark, output_dir).zones
    zone_feed = read_input(spark, data_dir, "zone_feed")
    table.replace(
        zones.get_latest_entries(zone_feed).withColumn("embedding", zero_vector())
    )
    zones_df = table.read()
    rejected_df = zone_feed.filter(isnull("zone_id")).select("entry_id").distinct()
    log.info(
        "stored %d zones; rejected %d entries without a zone id",
        zones_df.count(),
        rejected_df.count(),
    )
    nonzero_count = size(array_remove("embedding", lit(0.0).cast("float")))
    return zones_df.select(
        *ZONE_RECORD,
        size("embedding").alias("dims"),
        nonzero_count.alias("nonzero_values"),
    )


def zone_upsert(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the zone feed into the zone table, resetting the vectors of zones whose text changed."""
    table = warehouse_with_zones(spark, data_dir, output_dir).zones
    outcomes = table.apply_directory(read_input(spark, data_dir, "zone_feed"))
    non_key_cols = [name for name in ZONE_RECORD if name != "zone_id"]
    zones_df = table.read().select(
        *ZONE_RECORD,
        to_indicator(~is_valid_vector("embedding")).alias("needs_embedding"),
    )
    return zones_df.join(outcomes, "zone_id").select(
        "zone_id", "outcome", *non_key_cols, "needs_embedding"
    )


def zone_embed_refresh(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    encoder: Encoder = WordHashEncoder(),
) -> DataFrame:
    """Embed each zone's description and overwrite the zone table. A failure leaves the table unchanged."""
    table = warehouse_with_zones(spark, data_dir, output_dir).zones
    table.embed(encoder)
    text = zones.zone_text().alias("zone_text")
    dims = size("embedding").alias("dims")
    return table.read().select("zone_id", text, dims, "embedding")


def zone_vector_merge(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Update each zone with its latest valid vector from the feed, and quarantine rejected deliveries."""
    table = warehouse_with_zones(spark, data_dir, output_dir).zones
    table.merge_vectors(read_input(spark, data_dir, "vector_feed"))
    return zones.get_vector_provenance(table.read())


def vector_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count zones by borough and vector status: missing, wrong size, non-finite, placeholder, unnormalized or ok."""
    status = zones.vector_status("embedding").alias("status")
    status_df = (
        read_input(spark, data_dir, "zones")
        .select("zone_id", "borough", status)
        .distinct()
    )
    return status_df.groupBy("borough", "status").agg(count("*").alias("zone_count"))


def vector_normalize(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """L2-normalize each finite zone vector and return one row per element. Zero vectors stay zero."""
    vectors = read_input(spark, data_dir, "zones").select("zone_id", "embedding")
    finite_df = zones.deduplicate_zones(vectors.filter(all_finite("embedding")))
    return finite_df.select(
        "zone_id", posexplode(unit_vector("embedding")).alias("pos", "value")
    )


def embed_by_group(
    spark: SparkSession, data_dir: InputSource, seed: int = 42
) -> DataFrame:
    """Generate random fallback vectors without an encoder, clustered by borough with airports grouped separately."""
    embedded_df = zones.with_fallback_vectors(
        read_input(spark, data_dir, "zones"), seed
    )
    return embedded_df.select(
        "zone_id", "vector_group", size("embedding").alias("dims"), "embedding"
    )


def embed_documents(
    spark: SparkSession, data_dir: InputSource, encoder: Encoder = WordHashEncoder()
) -> DataFrame:
    """Embed the full text of each document."""
    documents = ensure_parallelism(read_input(spark, data_dir, "documents"))
    embedded_df = documents.select("doc_id", embed("text", encoder).alias("embedding"))
    return embedded_df.select("doc_id", size("embedding").alias("dims"), "embedding")
