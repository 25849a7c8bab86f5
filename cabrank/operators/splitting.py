"""A random stratified train/test split with exact class proportions, independent of row order and file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftright, xxhash64

from cabrank.operators.skew import repeat_rows
from cabrank.operators.timeline import with_prefix_sums
from cabrank.session import SHUFFLE_PARTITIONS

TEST_FRACTION = 0.2
SEED = 42


def compute_split_counts(
    rows: DataFrame, label_col: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return each distinct row with the number of its copies assigned to ``train`` and to ``test``.

    The distinct rows of each class are ordered by a seeded hash, and test rows are sampled at regular
    intervals. A class of ``n`` rows thus yields ``n * test_share`` test rows, rounded to the nearest
    integer, and a heavily duplicated row is itself split proportionally.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def compute_test_count(count: Column) -> Column:
        return floor(count * test_share + 0.5)

    columns = rows.columns
    row_counts = rows.groupBy(columns).agg(F.count("*").alias("_copies"))
    row_counts = row_counts.withColumn("_draw", xxhash64(lit(seed), *columns))
    leading_bits = SHUFFLE_PARTITIONS.of(rows.sparkSession).bit_length() + 3
    block_id = shiftright("_draw", 64 - leading_bits)
    cumulative_counts = with_prefix_sums(
        row_counts, [label_col], block_id, ["_draw", *columns], {"_ahead": "_copies"}
    )
    test_count = compute_test_count(
        col("_ahead") + col("_copies")
    ) - compute_test_count(col("_ahead"))
    return cumulative_counts.select(
        *columns, (col("_copies") - test_count).alias("train"), test_count.alias("test")
    )


def stratified_split(
    rows: DataFrame, label_col: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return every row with a ``split_name`` of ``train`` or ``test``."""
    split_counts = compute_split_counts(rows, label_col, test_share, seed)
    return repeat_rows(
        split_counts.unpivot(rows.columns, ["train", "test"], "split_name", "_copies"),
        "_copies",
    )
