"""An exact self-join on the Jaccard similarity of word shingles, with adaptive multi-match prefixes.

1. Count shingles across the corpus and select each document's prefix (see ``prefix_filter``).
2. Deduplicate identical shingle sets, so exact duplicates add no further cost.
3. Give each prefix shingle a *blocking key* (``home``): the smallest id of a set with that shingle in its
   shortest prefix. Grouping sets by these keys co-locates similar sets in far fewer groups than grouping
   by prefix shingle. Each pair is compared only under its smallest shared blocking key.
4. Split large groups into tiles of bounded size. Each tile generates candidates from prefixes alone; full
   sets are joined in only for members that share enough prefix shingles with another member.
5. Emit one row per linked member of each tile, rather than one per pair, and compute connected components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cabrank.llm.components import find_connected_components
from cabrank.llm.exchange import KeyedAggregator, bucket_count, shard_documents
from cabrank.llm.numbering import SurrogateKeyMapper
from cabrank.llm.prefix_filter import (
    CANDIDATES_SCHEMA,
    EDGES_SCHEMA,
    SETS_SCHEMA,
    TILE_KEYS,
    PrefixFilter,
)
from cabrank.llm.staging import (
    Stage,
    broadcast_or_salted_join,
    estimate_memory_bytes,
    materialize,
    workspace,
)
from cabrank.operators.skew import join_dimension

_BYTES_PER_WORD = 6

# This many shingles count as one extra block member, which bounds memory use per tile.
_SHINGLES_PER_MEMBER = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    block_members: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``n_links`` (the number of directly linked rows) for each row. See ``words.build_shingle_sets`` for shingling.

    Null and blank texts have empty sets and no links. The threshold is inclusive, and duplicate rows are
    linked to each other. Rows with a null id are dropped. Different texts that share an id each have their
    own links. ``max_matches`` (the maximum prefix matches a document can require) and ``block_members``
    (the side length of a tile) affect only performance.
    """
    if not 0 < threshold <= 1 or min(shingle_words, max_matches, block_members) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and the other parameters at least 1"
        )
    prefix_filter = PrefixFilter(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), max_matches
    )
    key_mapper = SurrogateKeyMapper.of(docs)
    with workspace(docs.sparkSession) as stage:
        shingle_sets = stage(_build_ordered_sets(key_mapper.apply(docs), prefix_filter))
        matchable_sets = shingle_sets.filter(col("digest").isNotNull())
        first_aggs = [
            first(name).alias(name)
            for name in ("size", "matches", "prefix", "shingles")
        ]
        distinct_sets = stage(
            matchable_sets.groupBy("digest").agg(
                F.min("doc_id").alias("id"), count("*").alias("copies"), *first_aggs
            )
        )

        tiles = _assign_tiles(distinct_sets, block_members, stage)
        candidates = _partition_by_tile(tiles).mapInArrow(
            prefix_filter.candidates, CANDIDATES_SCHEMA
        )
        full_sets = distinct_sets.select("id", "size", "copies", "shingles").hint(
            "merge"
        )
        edges = stage(
            _partition_by_tile(candidates.join(full_sets, "id")).mapInArrow(
                prefix_filter.verify, EDGES_SCHEMA
            )
        )

        members = join_dimension(
            matchable_sets.select("doc_id", "size", "digest"),
            stage(_assign_components(distinct_sets, edges, stage)),
            ["digest"],
        )
        singletons = shingle_sets.filter(col("digest").isNull()).select(
            "doc_id", "size", "doc_id", lit(0)
        )
        clustered = members.select(
            "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
        )
        return key_mapper.restore(
            materialize(clustered.union(singletons)), "doc_id", "component_id"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` component: the one with the smallest id, with all its columns."""
    keyed_docs = SurrogateKeyMapper.of(docs).apply(docs)
    canonical_ids = (
        cluster_near_duplicates(keyed_docs, shingle_words, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return (
        keyed_docs.drop("text")
        .dropDuplicates(["doc_id"])
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _build_ordered_sets(docs: DataFrame, prefix_filter: PrefixFilter) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    size_bytes = estimate_memory_bytes(texts, "text")
    # Frequencies are only used to order shingles and detect unique ones, so an occasional overcount is harmless.
    aggregator = KeyedAggregator(
        {"holders": (np.add, np.uint32)},
        bucket_count(size_bytes / _BYTES_PER_WORD),
        np.uint32,
    )
    return aggregator.run(
        shard_documents(texts, size_bytes),
        prefix_filter.frequencies,
        prefix_filter.profile,
        SETS_SCHEMA,
    )


def _find_blocking_keys(distinct_sets: DataFrame, stage: Stage) -> DataFrame:
    """Return the sorted blocking keys (``homes``) of each set whose shortest prefix overlaps another set's."""
    shortest_prefix = F.slice("prefix", 1, size("prefix") - col("matches") + 1)
    postings = distinct_sets.select(
        "id", "size", explode(shortest_prefix).alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("id").alias("home"), count("*").alias("holders")
    )
    keyed_postings = join_dimension(
        postings,
        stage(shingle_stats.filter("holders > 1").drop("holders")),
        ["shingle"],
        "inner",
    )
    return stage(
        keyed_postings.groupBy("id", "size").agg(
            sort_array(collect_set("home")).alias("homes")
        )
    )


def _assign_tiles(
    distinct_sets: DataFrame, block_members: int, stage: Stage
) -> DataFrame:
    """Assign sets to tiles, returning one row per assignment with the set's prefix."""
    blocking_keys = _find_blocking_keys(distinct_sets, stage)
    blocks_needed = F.sum(col("size") + _SHINGLES_PER_MEMBER) / (
        _SHINGLES_PER_MEMBER * block_members
    )
    block_counts = (
        blocking_keys.select("size", explode("homes").alias("home"))
        .groupBy("home")
        .agg(ceil(blocks_needed).alias("blocks"))
    )
    prefixes = blocking_keys.join(
        distinct_sets.select("id", "matches", "prefix").hint("merge"), "id"
    )
    members = prefixes.select("*", posexplode("homes").alias("rank", "home"))
    members = broadcast_or_salted_join(
        members, stage(block_counts.filter("blocks > 1")), ["home"]
    ).fillna({"blocks": 1})
    members = members.withColumn("block", pmod(xxhash64("id"), "blocks"))
    return members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        "home",
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
        F.slice("homes", 1, col("rank")).alias("earlier_homes"),
        *("block", "id", "size", "matches", "prefix"),
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "id")


def _assign_components(
    distinct_sets: DataFrame, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Return the component id and link count shared by all documents with the same ``digest``."""
    roots = find_connected_components(
        edges.filter("root < node").select("node", "root"), stage
    )
    self_edges = distinct_sets.select(
        "digest",
        col("id").alias("node"),
        col("id").alias("root"),
        expr("copies - 1 AS links"),
    )
    all_edges = self_edges.unionByName(edges, allowMissingColumns=True).unionByName(
        roots, allowMissingColumns=True
    )
    return (
        all_edges.groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.min("root").alias("component_id"),
            F.sum("links").alias("n_links"),
        )
        .drop("node")
    )
