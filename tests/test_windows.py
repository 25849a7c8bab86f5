from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from cabrank.functions.times import SECONDS_PER_DAY
from cabrank.operators.timeline import with_prefix_sums
from cabrank.operators.windows import LagSpec, RollingSpec, with_window_features
from cabrank.session import SHUFFLE_PARTITIONS, WINDOW_TASK_ROWS
from cabrank.sources.inputs import create_local_df
from tests.support import measured, settings, collect_sorted_tuples

ORIGIN = datetime(1970, 1, 1)
SCHEMA = {"key": "int", "time": "timestamp_ntz", "value": "double"}

SECONDS_STRATEGY = st.one_of(
    st.integers(-25, 25),
    st.sampled_from([SECONDS_PER_DAY - 1, SECONDS_PER_DAY, 400 * SECONDS_PER_DAY]),
)
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]), SECONDS_STRATEGY, st.none() | st.integers(-3, 3)
    ),
    min_size=25,
)
FAST_HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_events_df(spark, rows):
    return create_local_df(
        spark,
        [(key, ORIGIN + timedelta(seconds=ts), value) for key, ts, value in rows],
        SCHEMA,
    )


def brute_force(rows, seconds, include_current_second, grouped):
    result = Counter()
    for group in {key if grouped else 0 for key, _, _ in rows}:
        series = [row for row in rows if not grouped or row[0] == group]
        previous = 0
        for key, ts, value in sorted(
            series, key=lambda row: (row[1], row[2] is not None, row[2], row[0] or 0)
        ):
            window = [
                other_value
                for _, other_ts, other_value in series
                if ts - seconds <= other_ts < ts + include_current_second
            ]
            non_null = [
                other_value for other_value in window if other_value is not None
            ]
            mean = sum(non_null) / len(non_null) if non_null else None
            result[
                key, ORIGIN + timedelta(seconds=ts), value, len(window), mean, previous
            ] += 1
            previous = value
    return result


def assert_matches_brute_force(spark, rows, seconds, include_current_second, grouped):
    rolling = RollingSpec("mean", "value", seconds, include_current_second, "rows")
    lag = LagSpec("previous", "value", ("key",))
    result = with_window_features(
        make_events_df(spark, rows), "time", [rolling], lag, ["key"] if grouped else []
    )
    assert Counter(map(tuple, result.collect())) == brute_force(
        rows, seconds, include_current_second, grouped
    )


@pytest.mark.parametrize("grouped", [False, True])
@FAST_HYPOTHESIS_SETTINGS
@given(rows=ROWS_STRATEGY, seconds=st.integers(1, 12), own_second=st.booleans())
def test_window_features_match_brute_force(spark, grouped, rows, seconds, own_second):
    assert_matches_brute_force(spark, rows, seconds, own_second, grouped)


@pytest.mark.parametrize("grouped", [False, True])
def test_splitting_skewed_timestamp_in_skewed_null_group_preserves_results(
    spark, as_if_large, grouped
):
    skewed_rows = [
        (None, 5, value) for value in [None] * 30 + [1] * 90 + list(range(40))
    ]
    other_rows = [
        (key, ts, ts % 4)
        for key in (None, 1)
        for ts in (-3, 0, 4, 5, 6, 12, 13, 9 * SECONDS_PER_DAY)
    ]
    assert_matches_brute_force(spark, skewed_rows + other_rows, 7, False, grouped)


@pytest.mark.parametrize("groups", [100, 1], ids=["light", "heavy"])
def test_large_input_is_split_across_tasks(spark, as_if_large, groups):
    rows = [(n % groups, n // 4, n % 5) for n in range(2000)]
    with settings(
        spark, {SHUFFLE_PARTITIONS.key: 2, WINDOW_TASK_ROWS.key: 200}
    ), measured(spark) as metrics:
        assert_matches_brute_force(spark, rows, 7, True, grouped=True)
    assert metrics.task_rows < len(rows)


def test_outlier_affects_only_windows_that_contain_it(spark):
    rows = [(1, 0, 1e30), (1, 11, 0.25), (1, 12, 0.75)]
    result = with_window_features(
        make_events_df(spark, rows), "time", [RollingSpec("mean", "value", 10)]
    )
    assert [row[-1] for row in collect_sorted_tuples(result)] == [1e30, 0.25, 0.5]


def test_empty_input_returns_no_rows(spark):
    assert with_window_features(
        make_events_df(spark, []),
        "time",
        [RollingSpec("mean", "value", 5)],
        LagSpec("lag", "value"),
    ).isEmpty()


def test_zero_length_window_raises(spark):
    with pytest.raises(ValueError, match="at least one second"):
        with_window_features(
            make_events_df(spark, []), "time", [RollingSpec("mean", "value", 0)]
        )


def test_prefix_sums_accumulate_across_blocks(spark):
    df = spark.range(40).selectExpr("nullif(id % 2, 0) AS key", "id")
    result = with_prefix_sums(
        df, ["key"], floor(col("id") / 7), ["id"], {"before": "id"}
    )
    assert collect_sorted_tuples(result.select("id", "before")) == [
        (n, sum(range(n % 2, n, 2))) for n in range(40)
    ]
