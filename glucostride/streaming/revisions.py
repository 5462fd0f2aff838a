"""Streaming jobs that update tables incrementally and accept arbitrarily late readings.

With no watermark, Spark's state would grow without bound, so the target table holds the state
instead. Each batch is reduced to one partial aggregate per key and merged with the stored rows for
those keys, rewriting only the affected partitions. The merge is order-independent, so results do
not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.bundles import BundledWindow, Bundles
from glucostride.operators.readings import aggregate_slots, with_day
from glucostride.operators.timelines import merge_spans, merge_spans_within_group
from glucostride.operators.windows import (
    SUMMARY_WINDOWS,
    Windows,
    sum_measures,
    with_summary,
)
from glucostride.sources.table import Table, Transform
from glucostride.streaming.runtime import Run

SESSION_GAP = 1_800
DAILY_STEP_GOAL = 10_000


def _start_incremental_upsert(
    readings: DataFrame,
    table: Table,
    run: Run,
    key_cols: Sequence[str],
    aggregate_batch: Transform,
    merge: Transform,
) -> StreamingQuery:
    return run.start(
        readings,
        lambda df, batch_id: table.upsert(
            aggregate_batch(df), key_cols, batch_id, merge
        ),
    )


def start_summary_revisions(
    readings: DataFrame, table: Table, run: Run, windows: Windows = SUMMARY_WINDOWS
) -> StreamingQuery:
    """Upsert one summary per account and window, including a count of late readings."""
    key_cols = ["account", "window_end", "day"]
    bundles = Bundles(windows.period, windows.span)
    arrival_time = F.col("received_at")

    def build_aggregates(window: BundledWindow) -> list[Column]:
        in_window = window.in_last(windows.span)
        return [
            *sum_measures(windows, window),
            F.count_if(in_window & epoch.is_late(arrival_time, window.end)).alias(
                "n_late"
            ),
            F.max(F.when(in_window, arrival_time)).alias("last_received_at"),
        ]

    def aggregate_batch(df: DataFrame) -> DataFrame:
        summaries = with_summary(
            bundles.aggregate(bundles.assign(df), build_aggregates)
        )
        return summaries.withColumn("day", epoch.utc_day(F.col("end"))).drop("end")

    def merge(df: DataFrame) -> DataFrame:
        additive_cols = ("steps", "level_sum", "n_levels", "n_readings", "n_late")
        return with_summary(
            df.groupBy(*key_cols).agg(
                *(F.sum(name).alias(name) for name in additive_cols),
                F.max("last_received_at").alias("last_received_at"),
            )
        )

    return _start_incremental_upsert(
        readings, table, run, key_cols, aggregate_batch, merge
    )


def start_deduplication(readings: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Deduplicate by account and event time, keeping the first received and flagging conflicts."""
    key_cols = ["account", "epoch_time", "day"]
    measures = F.struct("steps_count", "glucose_level")
    sort_key = F.struct(
        "received_at",
        F.isnull("steps_count"),
        "steps_count",
        F.isnull("glucose_level"),
        "glucose_level",
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # This is a sort-based aggregation, which is fastest with a high-cardinality column first.
        merged = df.groupBy("epoch_time", "account", "day").agg(
            F.min(sort_key).alias("first"),
            F.sum("n_copies").alias("n_copies"),
            (F.bool_or("conflicting") | (F.min(measures) != F.max(measures))).alias(
                "conflicting"
            ),
        )
        value_cols = ("first.steps_count", "first.glucose_level", "first.received_at")
        return merged.select(*key_cols, *value_cols, "n_copies", "conflicting")

    candidates = with_day(readings).withColumns(
        {"n_copies": F.lit(1), "conflicting": F.lit(False)}
    )
    return _start_incremental_upsert(
        candidates, table, run, key_cols, deduplicate, deduplicate
    )


def start_step_goals(
    readings: DataFrame, table: Table, run: Run, goal: int = DAILY_STEP_GOAL
) -> StreamingQuery:
    """Upsert each account's daily step total and the 5-minute window in which it reached the goal.

    A late reading can change that window, so each row stores the day's slot totals (at most 288).
    """
    key_cols = ["account", "day"]
    running_total = F.sum("steps").over(Window.partitionBy(*key_cols).orderBy("slot"))
    first_at_goal = F.min(F.when(F.col("so_far") >= goal, F.struct("slot", "so_far")))

    def compute_goal_progress(slot_steps: DataFrame) -> DataFrame:
        return (
            slot_steps.withColumn("so_far", running_total)
            .groupBy(*key_cols)
            .agg(
                total("steps").alias("day_steps"),
                F.timestamp_seconds(first_at_goal["slot"] + epoch.SLOT).alias(
                    "reached_at"
                ),
                first_at_goal["so_far"].alias("steps_at_goal"),
                F.collect_list(F.struct("slot", "steps")).alias("slots"),
            )
        )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return compute_goal_progress(
            aggregate_slots(df).withColumn("day", epoch.utc_day(F.col("slot")))
        )

    def merge(df: DataFrame) -> DataFrame:
        slot_steps = df.select(*key_cols, F.inline("slots"))
        return compute_goal_progress(
            slot_steps.groupBy(*key_cols, "slot").agg(F.sum("steps").alias("steps"))
        )

    return _start_incremental_upsert(
        readings, table, run, key_cols, aggregate_batch, merge
    )


def start_wear_sessions(
    readings: DataFrame, table: Table, run: Run, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Upsert each account's wear sessions, which end after more than `gap` seconds of inactivity.

    Stored sessions are split at midnight, so a late reading rewrites one day for one account rather
    than its full history. `read_wear_sessions` merges them back together.
    """
    key_cols = ["account", "day"]

    def merge(spans: DataFrame) -> DataFrame:
        return merge_spans_within_group(spans, key_cols, gap, *_session_totals())

    def aggregate_batch(df: DataFrame) -> DataFrame:
        # Readings in the same `gap`-second bucket always belong to the same session.
        time_bucket = epoch.floor_to(F.col("epoch_time"), gap)
        partial_sessions = (
            with_day(df)
            .groupBy(*key_cols, time_bucket)
            .agg(
                F.min("epoch_time").alias("first_time"),
                F.max("epoch_time").alias("last_time"),
                F.count("*").alias("n_readings"),
                total("steps_count").alias("total_steps"),
                F.count("glucose_level").alias("n_levels"),
            )
        )
        return merge(partial_sessions)

    return _start_incremental_upsert(
        readings, table, run, key_cols, aggregate_batch, merge
    )


def read_wear_sessions(table: Table, gap: int = SESSION_GAP) -> DataFrame:
    """Read the table written by `start_wear_sessions`, merging sessions that cross midnight."""
    return merge_spans(table.read(), ["account"], gap, *_session_totals())


def _session_totals() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("n_readings", "total_steps", "n_levels")
    ]
