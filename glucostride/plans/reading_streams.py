"""Streaming jobs on the readings. Each processes all available input and returns its output.

Jobs that close windows write readings too late for one to `<work_dir>/feed/late`, with a reason.
They `drain` by default: the input is treated as complete, all windows close, and new input for the
same `work_dir` is an error. With `drain=False`, the latest windows stay open for the next run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions.payloads import build_alert_payload
from glucostride.operators.bundles import BUNDLE_SIZE
from glucostride.operators.strict_json import with_fields
from glucostride.operators.windows import SUMMARY_WINDOWS
from glucostride.plans.inputs import reading_feed, reading_stream, replayed_readings
from glucostride.schemas import ALERT_FIELDS
from glucostride.sources.table import Table, partition_by_hash, partition_by_hour
from glucostride.sources.topics import FolderTopic
from glucostride.streaming import revisions, status, windows
from glucostride.streaming.feed import (
    DEFAULT_OUT_OF_ORDER_SECONDS,
    arrival_time_clock,
    event_time_clock,
)
from glucostride.streaming.runtime import Run, append_available_now, await_all
from glucostride.streaming.windows import ALLOWED_LATENESS
from glucostride.workspace import resolve_run_dir


def stream_summary_with_lateness(
    spark: SparkSession,
    data_dir: str,
    lateness: int = ALLOWED_LATENESS,
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Append each account summary once, after waiting `lateness` seconds for late readings."""
    run_dir = resolve_run_dir(spark, work_dir)
    clock = arrival_time_clock("received_at", disorder)
    feed = reading_feed(spark, run_dir, clock, F.col("received_at"), lateness)
    with replayed_readings(spark, data_dir, feed, drain) as readings:
        summaries = windows.summarize_closed_windows(
            readings, SUMMARY_WINDOWS, lateness, BUNDLE_SIZE
        )
        return append_available_now(summaries.drop("n_levels"), run_dir)


def stream_summary_by_event_progress(
    spark: SparkSession,
    data_dir: str,
    delay: int = ALLOWED_LATENESS,
    min_batches: int = 4,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Append each account summary once many devices' event times are `delay` seconds past its end.

    Arrival times only order the replay, which runs in at least `min_batches` batches. They don't
    close windows or determine whether a reading is late.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    null_timestamp = F.lit(None).cast("timestamp")
    feed = reading_feed(spark, run_dir, event_time_clock(), null_timestamp, delay)
    with replayed_readings(spark, data_dir, feed, drain, min_batches) as readings:
        without_arrival_time = readings.withColumn("received_at", null_timestamp)
        summaries = windows.summarize_closed_windows(
            without_arrival_time, SUMMARY_WINDOWS, delay
        )
        return append_available_now(summaries.drop("n_levels"), run_dir)


def stream_late_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write readings that arrived after their window's end to a separate table."""
    late_readings = windows.late_readings(reading_stream(spark, data_dir))
    return append_available_now(late_readings, resolve_run_dir(spark, work_dir))


def stream_glucose_alerts(
    spark: SparkSession,
    data_dir: str,
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish one alert each time an account's 15-minute mean glucose becomes low or high."""
    run_dir = resolve_run_dir(spark, work_dir)
    clock = arrival_time_clock("received_at", disorder)
    topic = FolderTopic(spark, f"{run_dir}/alert_topic")
    feed = reading_feed(spark, run_dir, clock, F.col("received_at"), ALLOWED_LATENESS)
    with replayed_readings(spark, data_dir, feed, drain) as readings:
        alerts = windows.glucose_alerts(readings, bundle_size=BUNDLE_SIZE)
        messages = windows.to_messages(alerts, build_alert_payload())
        await_all(Run.within(run_dir).start(messages, topic.publish))
    published = with_fields(topic.read(), F.col("payload"), ALERT_FIELDS)
    return windows.from_messages(published, ALERT_FIELDS).drop("payload")


def stream_summary_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a summary table, writing windows immediately and updating them for late readings."""
    run_dir = resolve_run_dir(spark, work_dir)
    hour_partition = partition_by_hour(F.unix_seconds("window_end"))
    table = Table(spark, f"{run_dir}/summaries", by_day=True, within_day=hour_partition)
    readings = reading_stream(spark, data_dir)
    await_all(revisions.start_summary_revisions(readings, table, Run.within(run_dir)))
    return table.read().select(
        "account",
        "window_end",
        "total_steps",
        "avg_glucose",
        "n_late",
        "last_received_at",
    )


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings into a table by account and event time, keeping the first arrival."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(
        spark,
        f"{run_dir}/readings",
        by_day=True,
        within_day=partition_by_hour(F.col("epoch_time")),
    )
    readings = reading_stream(spark, data_dir)
    await_all(revisions.start_deduplication(readings, table, Run.within(run_dir)))
    return table.read().drop("day")


def stream_daily_step_goal(
    spark: SparkSession,
    data_dir: str,
    goal: int = revisions.DAILY_STEP_GOAL,
    work_dir: str | None = None,
) -> DataFrame:
    """Track each account's daily steps and the 5-minute window in which it reached the goal."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(
        spark, f"{run_dir}/goals", by_day=True, within_day=partition_by_hash("account")
    )
    readings = reading_stream(spark, data_dir)
    await_all(revisions.start_step_goals(readings, table, Run.within(run_dir), goal))
    return table.read().drop("slots")


def stream_wear_sessions(
    spark: SparkSession,
    data_dir: str,
    gap: int = revisions.SESSION_GAP,
    work_dir: str | None = None,
) -> DataFrame:
    """Track each account's wear sessions, which end after over `gap` seconds without a reading."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(
        spark,
        f"{run_dir}/sessions",
        by_day=True,
        within_day=partition_by_hash("account"),
    )
    readings = reading_stream(spark, data_dir)
    await_all(revisions.start_wear_sessions(readings, table, Run.within(run_dir), gap))
    return revisions.read_wear_sessions(table, gap)


def stream_account_status(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 3, 8, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Track each account's latest glucose and last-seen time; flag those inactive as of `now`."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(spark, f"{run_dir}/status")
    await_all(
        status.start_account_status(
            reading_stream(spark, data_dir), table, Run.within(run_dir)
        )
    )
    return status.read_account_status(table, now)
