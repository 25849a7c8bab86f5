import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cabrank.operators import skew
from cabrank.session import BROADCAST_BYTES, HEAVY_KEY_ROWS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

NUM_ROWS = 24_000


@pytest.fixture
def facts(spark, as_if_large):
    """Yield a skewed fact table where 50% of rows share one key and 10% have a null key."""
    with settings(
        spark, {HEAVY_KEY_ROWS.key: 500, "spark.sql.adaptive.enabled": "false"}
    ):
        key_expr = (
            "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 1000 END AS key"
        )
        yield spark.range(0, NUM_ROWS, 1, 32).selectExpr(key_expr, "id")


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_dimension_join_matches_plain_join(spark, facts, how):
    dimension_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        skew.join_dimension(facts, dimension_df, ["key"], how),
        facts.join(dimension_df, "key", how),
    )


def test_dimension_join_distributes_skewed_key(spark, facts):
    dimension_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    assert largest_task_share(facts.join(dimension_df, "key", "left")) > 0.5
    assert largest_task_share(skew.join_dimension(facts, dimension_df, ["key"])) < 0.25


def test_salted_join_preserves_rows_when_shuffle_is_recomputed(spark, facts):
    sc = spark.sparkContext
    joined_rdd = (
        skew.join_dimension(facts, spark.range(1000).toDF("key"), ["key"])
        .select("id")
        .rdd
    )
    partitions = list(range(joined_rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(joined_rdd, list, partitions[:3])
    # Simulate executor loss: Spark unregisters the executor's shuffle output and recomputes it.
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(joined_rdd, list, partitions[3:])
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(NUM_ROWS)
    )


def test_many_to_many_join_distributes_keys_skewed_on_either_side(spark, facts):
    left_df = facts.filter("id < 2000")
    right_df = spark.range(0, 1800, 1, 8).selectExpr(
        "array(7, 3, id)[id % 3] AS key", "id AS b"
    )
    joined_df = skew.join_many_to_many(left_df, right_df, ["key"], in_file_order=True)
    agg_exprs = ["count(*)", "sum(id * b)"]
    assert (
        joined_df.selectExpr(*agg_exprs).first()
        == left_df.join(right_df, "key").selectExpr(*agg_exprs).first()
    )
    assert largest_task_share(joined_df) < 0.35


def test_uniform_keys_are_not_skewed_regardless_of_row_count(spark, facts):
    assert not skew.SkewedKeys(facts, ["id"])
    assert not skew.SkewedKeys(
        spark.range(100_000).selectExpr("id % 100 AS key"), ["key"]
    )


def test_dimension_join_distributes_duplicates_from_single_input_partition(
    spark, facts
):
    duplicates_df = spark.range(0, NUM_ROWS, 1, 1).selectExpr("least(id, 7) AS key")
    assert (
        largest_task_share(
            skew.join_dimension(
                duplicates_df, spark.range(10).toDF("key"), ["key"], in_file_order=True
            )
        )
        < 0.35
    )


def test_salt_uses_row_position_only_when_in_file_order_is_set(spark, facts):
    dimension_df = spark.range(1000).toDF("key")
    assert "monotonically_increasing_id" not in get_physical_plan(
        skew.join_dimension(facts, dimension_df, ["key"])
    )
    assert "monotonically_increasing_id" in get_physical_plan(
        skew.join_dimension(facts, dimension_df, ["key"], in_file_order=True)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id % 10 = 0 AS wanted")
    flagged_df = skew.with_bloom_filter_flag(df, df.filter("wanted"), ["key"], "passed")
    assert flagged_df.filter("wanted AND NOT passed").isEmpty()
    assert flagged_df.filter("passed AND NOT wanted").count() < 20


def test_range_partitions_are_ordered_and_split_duplicate_keys(facts):
    partitioned_df = skew.with_range_partition_id(
        facts.select("key").dropna(), ["key"], "slice"
    )
    partition_stats = collect_sorted_tuples(
        partitioned_df.groupBy("slice").agg(F.min("key"), F.max("key"), count("*"))
    )
    assert all(
        previous[2] <= current[1]
        for previous, current in zip(partition_stats, partition_stats[1:])
    )
    assert max(size for *_, size in partition_stats) < NUM_ROWS / 6


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('a', 0L), ('b', 1L), (NULL, 1200001L) AS counted(name, copies)"
    )
    repeated_df = skew.repeat_rows(counts_df, "copies")
    assert collect_sorted_tuples(repeated_df.groupBy("name").count()) == [
        (None, 1_200_001),
        ("b", 1),
    ]
    assert largest_task_share(repeated_df) < 0.35


def test_broadcast_check_accounts_for_string_length(spark, as_if_large):
    with settings(spark, {BROADCAST_BYTES.key: 10_000}):
        assert skew.fits_broadcast(spark.range(100).selectExpr("id", "'short' AS text"))
        assert not skew.fits_broadcast(
            spark.range(100).selectExpr("id", "repeat('long', 100) AS text")
        )
