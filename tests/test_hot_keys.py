"""Tests for skew-aware operators, which must spread a hot key across multiple tasks."""

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.analytics.quality import compute_daily_quality
from glucostride.operators.groups import (
    exact_percentiles,
    aggregate_in_bounded_tasks,
    running_sums,
    split_by_size,
)
from glucostride.operators.joins import fits_broadcast, join_to, look_up
from tests.building import make_df, make_reading, collect_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def shuffle_joins(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({settings.BROADCAST_BYTES: 1_000})
    assert fits_broadcast(make_df(spark, [("short", 1)] * 10, KEY_VALUE_SCHEMA))
    assert not fits_broadcast(make_df(spark, [("long" * 300, 1)], KEY_VALUE_SCHEMA))
    assert not fits_broadcast(
        spark.range(1).select(F.array_repeat(F.struct("id"), 99).alias("a"))
    )


@pytest.mark.parametrize("limit", [0, 10**6], ids=["too large to broadcast", "small"])
def test_join_keeps_each_fact_row_exactly_once(spark, configure, shuffle_joins, limit):
    configure({settings.BROADCAST_BYTES: limit, settings.GROUP_ROWS: 10})
    fact_rows = [("hot", 0)] * 100 + [("cold", 1), ("unknown", 2)] + [(None, 3)] * 30
    labels = {"hot": "H", "cold": "C", "unused": "U"}
    dimension_df = make_df(spark, list(labels.items()), "key string, label string")
    joined_df = join_to(
        make_df(spark, fact_rows, KEY_VALUE_SCHEMA), dimension_df, ["key"]
    )
    assert collect_rows(joined_df.groupBy("value", "label").count()) == [
        (0, "H", 100),
        (1, "C", 1),
        (2, None, 1),
        (3, None, 30),
    ]


@pytest.mark.parametrize("join", [join_to, look_up])
def test_join_spreads_duplicate_rows_across_partitions(
    spark, configure, shuffle_joins, join
):
    configure({settings.BROADCAST_BYTES: 0, settings.GROUP_ROWS: 200})
    fact_df = make_df(spark, [("hot", 0)] * 20_000, KEY_VALUE_SCHEMA).repartition(100)
    joined_df = join(
        fact_df, make_df(spark, [("hot", "H")], "key string, label string"), ["key"]
    )
    assert joined_df.filter("label = 'H'").count() == 20_000
    assert max_partition_fraction(joined_df) < 0.25


def test_split_by_size_isolates_only_oversized_groups(spark, configure):
    df = make_df(spark, [("a", 1)] * 3 + [("b", 1)] * 4, KEY_VALUE_SCHEMA)
    assert split_by_size(df, ["key"])[1] is None
    configure({settings.GROUP_ROWS: 3})
    small_df, oversized_df = split_by_size(df, ["key"])
    assert (collect_rows(small_df), collect_rows(oversized_df)) == (
        [("a", 1)] * 3,
        [("b", 1)] * 4,
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_skewed_aggregation_returns_full_sums_with_bounded_partitions(
    spark, configure, hot
):
    configure({settings.GROUP_ROWS: 200, settings.TASK_ROWS: 200})
    unique_key_rows = [(str(n), n) for n in range(2_000)]
    df = make_df(
        spark, unique_key_rows + [(hot, 1)] * 2_000, KEY_VALUE_SCHEMA
    ).repartition(20)

    def sum_by_key(subset_df):
        assert max_partition_fraction(subset_df) < 0.15
        return subset_df.groupBy("key").sum("value")

    expected_df = make_df(spark, [*unique_key_rows, (hot, 2_000)], KEY_VALUE_SCHEMA)
    assert collect_rows(
        aggregate_in_bounded_tasks(df, ["key"], sum_by_key)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("limit", [1, 10**6])
def test_duplicate_detection_ignores_sign_of_zero_and_nan(spark, configure, limit):
    configure({settings.GROUP_ROWS: limit})
    levels = [0.0, -0.0, math.nan, -math.nan, None, None, 1.0]
    df = make_df(
        spark,
        [make_reading(None, n, level=level) for n in range(20) for level in levels],
    )
    assert collect_rows(compute_daily_quality(df), "n_rows", "n_repeats") == [(140, 60)]


def test_running_sums_accumulate_across_partitions(spark, shuffle_joins):
    df = make_df(
        spark, [("hot", n) for n in range(3_000)] + [("lone", 7)], KEY_VALUE_SCHEMA
    )
    result_df = running_sums(df, ["key"], "value", ["value"])
    expected = [
        ("hot", running_sum, sum(range(3_000)))
        for running_sum in accumulate(range(3_000))
    ]
    assert collect_rows(result_df, "key", "value_so_far", "value_in_all") == [
        *expected,
        ("lone", 7, 7),
    ]
    assert max_partition_fraction(result_df) < 1 / 3


@pytest.mark.parametrize("limit", [1, 50, 10**6])
def test_percentiles_are_exact_for_groups_of_any_size(spark, configure, limit):
    configure({settings.GROUP_ROWS: limit})
    rng = Random(2)
    groups = {
        "equal": [4] * 100,
        "lone": [9],
        "spread": sorted(rng.randrange(-500, 500) for _ in range(1_000)),
        "twenty": list(range(20)),
    }
    percentiles = {"p01": 1, "p55": 55, "p95": 95, "p100": 100}
    df = make_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        KEY_VALUE_SCHEMA,
    )
    assert collect_rows(exact_percentiles(df, ["key"], "value", percentiles)) == [
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
