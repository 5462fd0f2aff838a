"""Aggregations for skewed or high-cardinality groups. Ordered groups require non-null keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.operators.joins import estimate_key_counts, join_to
from glucostride.workspace import materialize

# Blocks are hash-partitioned across tasks, so several blocks per task balance the load better.
_BLOCKS_PER_TASK = 4


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that bounds the rows per task and uses all available cores."""
    min_tasks = math.ceil(n_rows / settings.max_task_rows(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def split_by_size(
    df: DataFrame, key: Sequence[str], sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Pass `sizes` if each group's row `count` is already materialized.
    """
    is_oversized = F.col("count") > settings.max_group_rows(df.sparkSession)
    if sizes is None:
        sizes = materialize(df.groupBy(*key).count().filter(is_oversized))
    hot_keys = sizes.filter(is_oversized).select(*key)
    if hot_keys.isEmpty():
        return df, None
    return join_to(df, hot_keys, key, "left_anti"), join_to(
        df, hot_keys, key, "left_semi"
    )


def aggregate_in_bounded_tasks(
    df: DataFrame, key: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a high-cardinality aggregation `agg_fn` that groups by `key` or at a finer grain.

    With Spark's map-side partial aggregation, a task would hold a group for nearly every input
    row. Instead, rows are first repartitioned by key, with the task count based on the row count.
    Only hot keys, which are few and combine well, use the default plan. They are detected by
    sampling, which affects only the execution strategy: every row is aggregated.
    """
    small_df, large_df = split_by_size(
        df, key, materialize(estimate_key_counts(df, key))
    )
    result = agg_fn(
        small_df.repartition(estimate_task_count(df.sparkSession, df.count()), *key)
    )
    return result if large_df is None else result.unionByName(agg_fn(large_df))


def running_sums(
    df: DataFrame, key: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's running sum by `order_col` as `<col>_so_far` and total as `<col>_in_all`.

    Rows are range-partitioned into blocks of similar size. Each block is summed separately and
    offset by the total of the preceding blocks, so no task needs a whole group. Rows tied on
    `order_col` are summed together and share a block, so pre-aggregate them.
    """
    n_blocks = _BLOCKS_PER_TASK * settings.shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(n_blocks, *key, order_col)
    # Materialize because range boundaries are sampled and could change on recomputation.
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    group_window = Window.partitionBy(*key).orderBy("_block")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_cols = {f"{col}_so_far": col for col in value_cols}
    block_offsets = blocks.groupBy(*key, "_block").agg(
        *(
            F.sum(F.sum(col)).over(preceding).alias(name)
            for name, col in running_cols.items()
        ),
        *(
            F.sum(F.sum(col)).over(unbounded).alias(f"{col}_in_all")
            for col in value_cols
        ),
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(order_col)
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(col).over(block_window))
        for name, col in running_cols.items()
    }
    return blocks.join(block_offsets, [*key, "_block"]).withColumns(sums).drop("_block")


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *aggs: Column,
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    `percents` maps output column names to integer percentiles from 1 to 100. The result also has
    the group's `count` and the extra aggregates in `aggs`. Values must not be null.
    """
    totals = materialize(df.groupBy(*key).agg(F.count("*").alias("count"), *aggs))
    small_df, large_df = split_by_size(df.select(*key, value_col), key, totals)
    result = _small_group_percentiles(small_df, key, value_col, percents)
    if large_df is not None:
        result = result.unionByName(
            _large_group_percentiles(large_df, key, value_col, percents)
        )
    return totals.join(result, list(key))


def _small_group_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles from one sorted array per group, for groups known to be small."""
    sorted_df = df.groupBy(*key).agg(
        F.sort_array(F.collect_list(value_col)).alias("rising")
    )
    percentiles = [
        F.element_at(
            "rising", F.ceil(F.size("rising") * percent / 100).cast("int")
        ).alias(name)
        for name, percent in percents.items()
    ]
    return sorted_df.select(*key, *percentiles)


def _large_group_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    rank = F.col("count_so_far")
    group_size = F.col("count_in_all")
    percentiles = [
        F.min(F.when(rank * 100 >= group_size * percent, F.col(value_col))).alias(name)
        for name, percent in percents.items()
    ]
    histogram = df.groupBy(*key, value_col).count()
    return (
        running_sums(histogram, key, value_col, ["count"])
        .groupBy(*key)
        .agg(*percentiles)
    )
