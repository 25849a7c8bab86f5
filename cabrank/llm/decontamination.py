"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Every sliding *window* of a document with the same length as a benchmark item is a candidate match.
Windows and items are fingerprinted with a 64-bit SimHash of their weighted shingles (Charikar, 2002).
Fingerprints are split into blocks, and any two within the Hamming radius must differ by at most
``radius // blocks`` bits in some block (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). An equi-join on blocks therefore finds every such pair, and each pair is
verified with its exact weighted Jaccard similarity.

A window that shares too few shingles with the items of its length cannot pass verification, so it is
pruned before fingerprinting. This does not affect the results and skips nearly all of a clean corpus.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabrank.llm.numbering import SurrogateKeyMapper
from cabrank.llm.staging import broadcast_or_salted_join, materialize, workspace

_SIMHASH_BITS = 64

# Weights in nats are scaled to integers by this factor so that sums do not depend on row order.
_WEIGHT_SCALE = 100

_WINDOW_KEYS = ["doc_id", "start", "size"]
_ITEM_KEYS = ["item", "size"]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
    blocks: int = 4,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the benchmark items (``item_id``, ``text``) they contain.

    Returns ``doc_id``, ``item_id``, and the ``similarity``, ``start`` (word offset) and ``distance`` (in bits)
    of the most similar window, with ties broken by earliest start. Words are lowercased runs of letters and
    digits. Each occurrence of a shingle is weighted by its inverse document frequency (IDF) across items.
    Exact copies are always found. At the default threshold, the expected Hamming distance is 10 +/- 3 bits.

    Texts and items that are null or shorter than one shingle never match, nor do documents with a null ID.
    Duplicate rows produce each pair once, while different texts with the same ID are matched separately.
    Items with identical words are all reported.
    """
    if (
        not 0 < threshold <= 1
        or shingle_words < 1
        or radius < 0
        or not 2 <= blocks <= _SIMHASH_BITS
    ):
        raise ValueError(
            "need 0 < threshold <= 1, shingle_words >= 1, radius >= 0 and 2 to 64 blocks"
        )
    key_mapper = SurrogateKeyMapper.of(docs)
    texts = (
        key_mapper.apply(docs)
        .select("doc_id", "text")
        .filter(col("doc_id").isNotNull())
    )
    with workspace(docs.sparkSession) as stage:
        items = _with_words(benchmark.select("item_id", "text"), shingle_words).filter(
            "shingles > 0"
        )
        items = stage(items.withColumn("item", xxhash64("words")).distinct())
        distinct_items = items.drop("item_id").distinct()
        # Shingles absent from the benchmark get the maximum IDF, as if they occurred in one item.
        idf = log1p(distinct_items.count() / coalesce("holders", lit(1)))
        weight = ceil(_WEIGHT_SCALE * idf)

        item_shingles = stage(
            _count_item_shingles(distinct_items, shingle_words).withColumn(
                "weight", weight
            )
        )
        start_ranges = stage(
            _find_candidate_windows(
                texts,
                stage(_build_shingle_index(item_shingles, threshold)),
                shingle_words,
            )
        )
        item_freqs = (
            item_shingles.filter("holders > 1").select("shingle", "holders").distinct()
        )
        window_shingles = broadcast_or_salted_join(
            _count_window_shingles(texts, start_ranges, shingle_words),
            item_freqs,
            ["shingle"],
        )
        window_shingles = stage(window_shingles.withColumn("weight", weight))

        # Split the bit flips between both sides of the join (meet in the middle) to keep the item table small.
        max_flips = radius // blocks
        item_blocks = _explode_simhash_blocks(
            _compute_simhashes(item_shingles, _ITEM_KEYS),
            blocks,
            max_flips - max_flips // 2,
        )
        item_blocks = stage(
            item_blocks.withColumnsRenamed(
                {"simhash": "item_simhash", "total": "item_total"}
            )
        )
        window_blocks = _explode_simhash_blocks(
            _compute_simhashes(window_shingles, _WINDOW_KEYS), blocks, max_flips // 2
        )
        candidates = broadcast_or_salted_join(
            window_blocks, item_blocks, ["size", "block", "bits"], "inner"
        )
        candidates = candidates.selectExpr(
            *_WINDOW_KEYS,
            "item",
            "total",
            "item_total",
            "bit_count(simhash ^ item_simhash) AS distance",
        )
        scored = _verify_candidates(
            candidates.filter(col("distance") <= radius).distinct(),
            window_shingles,
            item_shingles,
        )

        best_window = max_by(
            struct("similarity", "start", "distance"),
            struct("similarity", -col("start")),
        )
        matches = (
            scored.filter(col("similarity") >= threshold)
            .groupBy("doc_id", "item")
            .agg(best_window.alias("window"))
        )
        matches = broadcast_or_salted_join(
            matches, items.select("item", "item_id"), ["item"], "inner"
        )
        return key_mapper.restore(
            materialize(matches.select("doc_id", "item_id", "window.*")), "doc_id"
        )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and max ``similarity`` (0 if none)."""
    keyed_docs = SurrogateKeyMapper.of(docs).apply(docs)
    matches = find_benchmark_passages(keyed_docs, benchmark, **options)
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    max_similarity = F.max("similarity").alias("similarity")
    id_mapping = keyed_docs.select("doc_id", col("row.doc_id").alias("given_id"))
    return id_mapping.join(
        matches.groupBy("doc_id").agg(item_ids, max_similarity), "doc_id", "left"
    ).selectExpr(
        "given_id AS doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows matched by ``find_benchmark_passages`` and return the rest unchanged."""
    keyed_docs = SurrogateKeyMapper.of(docs).apply(docs)
    contaminated_ids = find_benchmark_passages(keyed_docs, benchmark, **options).select(
        "doc_id"
    )
    return broadcast_or_salted_join(
        keyed_docs, contaminated_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _with_words(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its tokens (``words``) and shingle count (``shingles``)."""
    df = df.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    return df.drop("text").withColumn("shingles", size("words") - shingle_words + 1)


def _shingle_at(position: Column, shingle_words: int) -> Column:
    return xxhash64(
        *(col("words")[position + offset] for offset in range(shingle_words))
    )


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its position (``place``) and hash (``shingle``)."""
    positions = when(col("shingles") > 0, sequence(lit(0), col("shingles") - 1))
    return df.withColumn("place", explode(positions)).withColumn(
        "shingle", _shingle_at(col("place"), shingle_words)
    )


def _count_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Count each shingle's occurrences per item (``count``) and the items that contain it (``holders``)."""
    counts = (
        _explode_shingles(items, shingle_words)
        .groupBy("item", col("shingles").alias("size"), "shingle")
        .count()
    )
    return counts.join(
        counts.groupBy("shingle").agg(count("*").alias("holders")), "shingle"
    )


def _build_shingle_index(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Index shingles by item ``size``, with the minimum number of hits (``needed``) for a window to match.

    A matching window must cover at least ``threshold`` of an item's total weight. Taking the item's
    shingles in descending weight order gives a lower bound on the number of hits.
    """
    occurrences = item_shingles.withColumn("copy", expr("explode(sequence(1, count))"))
    item_window = Window.partitionBy("item")
    preceding_weight = F.sum("weight").over(
        item_window.orderBy(desc("weight"), "shingle", "copy")
    ) - col("weight")
    occurrences = occurrences.withColumn(
        "short", preceding_weight / F.sum("weight").over(item_window) < threshold
    )
    min_hits_by_item = occurrences.groupBy(*_ITEM_KEYS).agg(
        count_if("short").cast("int").alias("needed")
    )
    min_hits_by_size = min_hits_by_item.groupBy("size").agg(
        F.min("needed").alias("needed")
    )
    return (
        item_shingles.select("shingle", "size")
        .distinct()
        .join(min_hits_by_size, "size")
    )


def _find_candidate_windows(
    texts: DataFrame, shingle_index: DataFrame, shingle_words: int
) -> DataFrame:
    """Find windows with enough index hits, as inclusive ranges of start positions (``first``, ``last``).

    This is the only pass over all words. It runs as one code-generated loop with a hash probe per word.
    """
    shingles = _explode_shingles(_with_words(texts, shingle_words), shingle_words).drop(
        "words"
    )
    hits = broadcast_or_salted_join(
        shingles, shingle_index, ["shingle"], "inner"
    ).groupBy("doc_id", "shingles", "size", "needed")
    # A window whose first hit is hits[i] must start after hits[i - 1] and include hits[i + needed - 1].
    return (
        hits.agg(sort_array(collect_set("place")).alias("hits"))
        .filter("size(hits) >= needed")
        .withColumn("i", expr("explode(sequence(0, size(hits) - needed))"))
        .selectExpr(
            "doc_id",
            "size",
            "greatest(0, get(hits, i - 1) + 1, hits[i + needed - 1] - size + 1) AS first",
            "least(hits[i], shingles - size) AS last",
        )
        .filter("first <= last")
    )


def _count_window_shingles(
    texts: DataFrame, start_ranges: DataFrame, shingle_words: int
) -> DataFrame:
    """Count shingle occurrences per candidate window. Only documents with a candidate window are shuffled."""
    candidate_docs = broadcast_or_salted_join(
        texts, start_ranges.select("doc_id"), ["doc_id"], "left_semi"
    )
    candidate_docs = _with_words(
        candidate_docs.groupBy("doc_id").agg(F.max("text").alias("text")), shingle_words
    )
    ranges_by_doc = start_ranges.groupBy("doc_id").agg(
        collect_set(struct("size", "first", "last")).alias("stretches")
    )
    return (
        candidate_docs.join(ranges_by_doc, "doc_id")
        .select("doc_id", "words", "shingles", inline("stretches"))
        .filter("last + size <= shingles")
        .withColumn("start", expr("explode(sequence(first, last))"))
        .withColumn("place", expr("explode(sequence(start, start + size - 1))"))
        .groupBy(
            *_WINDOW_KEYS, _shingle_at(col("place"), shingle_words).alias("shingle")
        )
        .count()
    )


def _compute_simhashes(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``total`` weight and ``simhash`` per group, setting each bit by weighted majority vote."""
    bit_weights = [
        expr(f"sum(count * weight * getbit(shingle, {bit})) AS bit{bit}")
        for bit in range(_SIMHASH_BITS)
    ]
    simhash = " | ".join(
        f"if(2 * bit{bit} > total, shiftleft(1L, {bit}), 0L)"
        for bit in range(_SIMHASH_BITS)
    )
    weight_sums = shingles.groupBy(*keys).agg(
        expr("sum(count * weight) AS total"), *bit_weights
    )
    return weight_sums.selectExpr(*keys, "total", f"{simhash} AS simhash")


def _explode_simhash_blocks(
    fingerprints: DataFrame, blocks: int, max_flips: int
) -> DataFrame:
    """Explode fingerprints into one row per ``block`` and ``bits`` value within Hamming distance ``max_flips``."""
    probes = []
    for block in range(blocks):
        start_bit, end_bit = (
            _SIMHASH_BITS * block // blocks,
            _SIMHASH_BITS * (block + 1) // blocks,
        )
        bits = [1 << bit for bit in range(end_bit - start_bit)]
        flip_masks = ", ".join(
            f"{sum(flipped)}L"
            for n in range(max_flips + 1)
            for flipped in combinations(bits, n)
        )
        block_value = f"shiftright(simhash, {start_bit}) & {sum(bits)}L"
        probes.append(
            f"struct({block} AS block, {block_value} AS own, array({flip_masks}) AS changes)"
        )
    exploded = fingerprints.selectExpr("*", f"inline(array({', '.join(probes)}))")
    exploded = exploded.withColumn("change", explode("changes"))
    return exploded.selectExpr(*fingerprints.columns, "block", "own ^ change AS bits")


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add the exact weighted Jaccard ``similarity`` of each candidate window and item pair."""
    item_counts = item_shingles.select(
        "item", "shingle", col("count").alias("item_count")
    )
    shared_shingles = broadcast_or_salted_join(
        candidates.join(window_shingles, _WINDOW_KEYS),
        item_counts,
        ["item", "shingle"],
        "inner",
    )
    intersection_weight = F.sum(least("count", "item_count") * col("weight"))
    similarity = intersection_weight / (
        col("total") + col("item_total") - intersection_weight
    )
    return shared_shingles.groupBy(*candidates.columns).agg(
        similarity.alias("similarity")
    )
