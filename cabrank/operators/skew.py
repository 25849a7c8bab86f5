"""Helpers for data skew, where one key or one duplicated row accounts for a large share of a table.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
it never splits a window. These helpers cover the other cases. They change how rows are partitioned
without changing the result. Salts are deterministic, so a task retried after executor loss sends
every row to the same partition as before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from cabrank.functions.numbers import total
from cabrank.session import BROADCAST_BYTES, HEAVY_KEY_ROWS, SHUFFLE_PARTITIONS
from cabrank.sources.files import materialize
from cabrank.sources.inputs import create_local_df

# Expected number of sampled rows for a key that is exactly at the skew threshold.
_SAMPLE_HITS = 50
_SPLITS_PER_PARTITION = 4
_COPIES_PER_SPLIT = 50_000

# Maximum rows in a Bloom filter. Each holds a word index and a 64-bit word, for 16 MB in total.
_FILTER_WORDS = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _has_vectors(rows: DataFrame) -> bool:
    return any(
        dtype == "binary" or dtype.startswith("array") for _, dtype in rows.dtypes
    )


def is_estimated_small(rows: DataFrame) -> bool:
    """Return whether the size estimate is reliable and within Spark's auto-broadcast threshold.

    Estimates are unreliable for vector columns, because Spark assumes that an array has one element.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return not _has_vectors(rows) and estimate_size_bytes(rows) <= threshold


def deterministic_salt(in_file_order: bool = False) -> Column:
    """Return a salt that can separate identical rows and is stable across task retries.

    After a shuffle, row order can change between attempts and only the partition id is stable.
    Set ``in_file_order`` when the rows come directly from a file scan to salt by row position instead.
    """
    return monotonically_increasing_id() if in_file_order else spark_partition_id()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table of numbers and strings fits the broadcast limit, measuring it if necessary."""
    if is_estimated_small(rows):
        return True
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    (size_bytes,) = rows.agg(
        total(sum(string_sizes, lit(8 * (len(rows.columns) + 1))))
    ).first()
    return size_bytes <= BROADCAST_BYTES.of(rows.sparkSession)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be scanned in parallel, ahead of expensive per-row work."""
    spark = rows.sparkSession
    if estimate_size_bytes(rows) > spark._jconf.filesMaxPartitionBytes():
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism)


class SkewedKeys:
    """The keys of a table that are too frequent for one task, detected by sampling.

    A skewed key has more rows than the target split size, a fixed fraction of an average shuffle
    partition. There are thus only a few per partition, which bounds what is collected and broadcast.
    ``partitions`` is the partition count of the upcoming shuffle, and defaults to the session's.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], partitions: int | None = None
    ):
        self._spark = rows.sparkSession
        self._partitions = partitions or SHUFFLE_PARTITIONS.of(self._spark)
        self._hash = xxhash64(*keys)
        self._pieces = [] if is_estimated_small(rows) else self._find(rows)

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def _find(self, rows: DataFrame) -> list[tuple[int, int]]:
        skew_threshold = HEAVY_KEY_ROWS.of(self._spark)
        total_splits = self._partitions * _SPLITS_PER_PARTITION
        fraction = min(1.0, _SAMPLE_HITS / skew_threshold)
        # The rollup's grand total row, which has a null key, gives the sample size.
        counts = (
            rows.select(self._hash.alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = dict(
            counts.filter(col("count") > skew_threshold * fraction)
            .orderBy(desc("count"))
            .take(total_splits + 1)
        )
        split_size = top_counts.pop(None, 0) / total_splits
        return [
            (key, math.ceil(count / split_size))
            for key, count in top_counts.items()
            if count > split_size
        ]

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for the row's key (1 unless the key is skewed)."""
        bucket_counts = create_local_df(
            self._spark, self._pieces, {"_key": "bigint", "_pieces": "int"}
        )
        marked = rows.join(broadcast(bucket_counts), self._hash == col("_key"), "left")
        return marked.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_key")

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows by key into (non-skewed, skewed) DataFrames."""
        marked = self.mark(rows)
        return marked.filter("_pieces = 1").drop("_pieces"), marked.filter(
            "_pieces > 1"
        ).drop("_pieces")

    def salt(
        self,
        skewed_side: DataFrame,
        replicated_side: DataFrame,
        salt_col: str,
        in_file_order: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column that assigns each skewed row to one bucket and replicates its matches to all buckets."""
        assigned_salt = (deterministic_salt(in_file_order) % col("_pieces")).cast("int")
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        return (
            self.mark(skewed_side).withColumn(salt_col, assigned_salt).drop("_pieces"),
            self.mark(replicated_side).withColumn(salt_col, all_salts).drop("_pieces"),
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    in_file_order: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table of any size that has few rows per key.

    ``keys_from`` is a DataFrame with the same keys as ``facts`` that is cheaper to sample. ``in_file_order``
    states that the facts were not shuffled, so that a key can be split even within one partition.
    """
    if not is_estimated_small(dimension) and (
        skewed_keys := SkewedKeys(keys_from or facts, on)
    ):
        facts, dimension = skewed_keys.salt(facts, dimension, "_salt", in_file_order)
        on = [*on, "_salt"]
    if _has_vectors(dimension):
        # Force a sort-merge join: Spark badly underestimates vector sizes and would otherwise broadcast.
        dimension = dimension.hint("merge")
    return facts.join(dimension, list(on), how).drop("_salt")


def with_bloom_filter_flag(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that is true for all rows whose keys occur in ``build_side``, and false for most of the rest.

    ``rows`` is not shuffled. The keys of ``build_side`` are hashed into a broadcast bitmap of bounded size.
    False positives increase beyond roughly ten million keys, but there are never false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn(flag_col, getbit("_bits", bit_index).eqNullSafe(1)).drop(
        "_word", "_bits"
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Full rows are shuffled only if their key may be duplicated."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1")
    flagged = with_bloom_filter_flag(rows, duplicate_keys, [key], "_repeated")
    return (
        flagged.filter("NOT _repeated")
        .union(flagged.filter("_repeated").dropDuplicates([key]))
        .drop("_repeated")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], in_file_order: bool = False
) -> DataFrame:
    """Inner join two tables, salting skewed keys on either side. See ``join_dimension`` for ``in_file_order``."""
    left_skewed_keys = SkewedKeys(left, on)
    right_skewed_keys = SkewedKeys(right, on)
    salt_cols = []
    if left_skewed_keys:
        left, right = left_skewed_keys.salt(left, right, "_left_salt", in_file_order)
        salt_cols.append("_left_salt")
    if right_skewed_keys:
        right, left = right_skewed_keys.salt(right, left, "_right_salt", in_file_order)
        salt_cols.append("_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def with_range_partition_id(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition id. Ties are salted to balance partitions.

    Range boundaries are sampled, so the result is materialized to give every later step the same partitions.
    """
    partitioned = (
        rows.withColumn("_tie", deterministic_salt())
        .repartitionByRange(
            SHUFFLE_PARTITIONS.of(rows.sparkSession) * 2, *order_by, "_tie"
        )
        .withColumn(output_col, spark_partition_id())
    )
    return materialize(partitioned.drop("_tie"))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    return top_k_per_key(rows, keys, order_by, 1).drop("rank")


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with their ``rank``.

    Spark applies a rank limit before the shuffle as well as after it, so no task shuffles more than
    ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in ``count_col``, splitting large counts across tasks."""
    split_starts = explode(sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_SPLIT)))
    splits = rows.filter(col(count_col) > 0).withColumn("_start", split_starts)
    split_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_SPLIT))
    return (
        splits.repartition(SHUFFLE_PARTITIONS.of(rows.sparkSession), *splits.columns)
        .withColumn("_copy", explode(sequence(lit(1), split_size)))
        .drop(count_col, "_start", "_copy")
    )
