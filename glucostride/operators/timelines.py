"""Time-ordered operations on slots that avoid sending an account's full history to one task.

Slots are partitioned by account and time bucket (the `stretch` column). A bucket covers as many
whole days as fit within the per-task row limit. Each partition is sorted independently, and only
rows near a boundary are shared between buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions import epoch


def time_bucket_seconds(spark: SparkSession) -> int:
    """Return the time bucket size in seconds."""
    return max(1, settings.max_group_rows(spark) * epoch.SLOT // epoch.DAY) * epoch.DAY


def timeline_window() -> WindowSpec:
    """Return the slot-ordered window per account and time bucket, for use in `with_neighbours`."""
    return Window.partitionBy("account", "stretch").orderBy("slot")


def at_offset(column: str, offset_seconds: int) -> Column:
    """Return `column` from the account's slot exactly `offset_seconds` later (earlier if < 0)."""
    return F.max(column).over(
        timeline_window().rangeBetween(offset_seconds, offset_seconds)
    )


def with_neighbours(
    slots: DataFrame, columns: Mapping[str, Column], max_offset: int
) -> DataFrame:
    """Add `columns` computed over `timeline_window()`.

    The expressions must look at most `max_offset` seconds backward or forward. Slots near a
    boundary are replicated into neighbouring buckets, and the copies are dropped afterwards.
    """
    slot = F.col("slot")
    bucket_seconds = time_bucket_seconds(slots.sparkSession)
    first_bucket = epoch.floor_to(slot - max_offset, bucket_seconds)
    last_bucket = epoch.floor_to(slot + max_offset, bucket_seconds)
    return (
        slots.withColumn(
            "stretch",
            F.explode(F.sequence(first_bucket, last_bucket, F.lit(bucket_seconds))),
        )
        .withColumns(dict(columns))
        .filter(F.col("stretch") == epoch.floor_to(slot, bucket_seconds))
    )


def merge_spans(
    spans: DataFrame, group_keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans like `merge_spans_within_group`, for groups that may cover years of data.

    Spans are first merged within each time bucket. Only results near a bucket boundary are then
    merged across the group's buckets. Input spans must not cross midnight.
    """
    first_time = F.col("first_time")
    last_time = F.col("last_time")
    bucket_seconds = time_bucket_seconds(spans.sparkSession)
    # Rows from `with_neighbours` are already partitioned by this column.
    if "stretch" not in spans.columns:
        spans = spans.withColumn("stretch", epoch.floor_to(first_time, bucket_seconds))
    bucket_spans = merge_spans_within_group(
        spans, [*group_keys, "stretch"], max_gap, *aggregates
    )
    is_interior = epoch.floor_to(
        first_time - max_gap, bucket_seconds
    ) == epoch.floor_to(last_time + max_gap, bucket_seconds)
    bucket_spans = bucket_spans.withColumn(
        "stretch", F.when(is_interior, F.col("stretch"))
    )
    return merge_spans_within_group(
        bucket_spans, [*group_keys, "stretch"], max_gap, *aggregates
    ).drop("stretch")


def merge_spans_within_group(
    spans: DataFrame, group_keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans (`first_time` to `last_time`) that are at most `max_gap` seconds apart.

    Each of the `aggregates` must be aliased to its input column name so that the result can be
    merged again.
    """
    window = Window.partitionBy(*group_keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    return (
        spans.withColumn("after_gap", F.col("first_time") - max_previous_end > max_gap)
        .withColumn("number", F.count_if("after_gap").over(window))
        .groupBy(*group_keys, "number")
        .agg(*bounds, *aggregates)
        .drop("number")
    )


def find_consecutive_runs(
    slots: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return runs of consecutive slots in each group, with their `start`, `end` and `n_slots`."""
    run_start = F.col("first_time")
    run_end = F.col("last_time") + epoch.SLOT
    spans = slots.withColumns({"first_time": F.col("slot"), "last_time": F.col("slot")})
    return merge_spans(spans, group_keys, epoch.SLOT, *aggregates).withColumns(
        {
            "start": F.timestamp_seconds(run_start),
            "end": F.timestamp_seconds(run_end),
            "n_slots": ((run_end - run_start) / epoch.SLOT).cast("bigint"),
        }
    )
