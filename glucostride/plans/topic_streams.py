"""Streaming jobs on the topics. Each processes all available input and returns its output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.functions.payloads import build_step_payload
from glucostride.operators.parsing import valid_step_messages
from glucostride.operators.windows import STEP_WINDOWS, step_totals
from glucostride.plans.inputs import usable_readings
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.datasets import announcement_topic, object_store, stream_table
from glucostride.sources.table import Table, partition_by_hour
from glucostride.sources.topics import PartitionedTopic, partition_and_offset
from glucostride.streaming import consumers, matching
from glucostride.streaming.feed import DEFAULT_OUT_OF_ORDER_SECONDS
from glucostride.streaming.replay import replay
from glucostride.streaming.runtime import Run, append_available_now, await_all
from glucostride.streaming.windows import to_messages
from glucostride.workspace import materialize, resolve_run_dir


def load_recommendation_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid, deduplicated messages from the recommendation topic into a table."""
    run_dir = resolve_run_dir(spark, work_dir)
    hour_partition = partition_by_hour(F.unix_seconds("publish_time"))
    table = Table(
        spark, f"{run_dir}/recommendations", by_day=True, within_day=hour_partition
    )
    quarantine = BatchLog(spark, f"{run_dir}/quarantine", schemas.QUARANTINE)
    messages = stream_table(spark, data_dir, "recommendation_messages")
    await_all(
        consumers.start_recommendation_loading(
            messages, table, quarantine, Run.within(run_dir)
        )
    )
    return table.read().drop("day")


def keyed_topic_round_trip(
    spark: SparkSession,
    data_dir: str,
    n_partitions: int = 8,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the 10-minute step totals to a topic keyed by account, then consume them.

    Returns the consumed messages with their partition, offset and per-account sequence number.
    Subsequent runs publish only new or changed totals.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    topic = PartitionedTopic(spark, f"{run_dir}/step_topic", n_partitions)
    totals = step_totals(usable_readings(spark, data_dir), STEP_WINDOWS.period)
    messages = to_messages(totals, build_step_payload(double_encode=True))
    unsent = materialize(
        messages.join(topic.read(), ["key", "window_end", "payload"], "left_anti")
    )
    if not unsent.isEmpty():
        topic.publish(unsent)

    partition, offset = partition_and_offset(F.col("message_id"))
    value_cols = ("account", "window_end", "total_steps")
    consumed = valid_step_messages(topic.stream()).select(
        *value_cols, partition.alias("partition_no"), offset.alias("record_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("account").orderBy("record_offset")
    )
    return append_available_now(consumed, run_dir).select(
        *value_cols,
        row_number.cast("bigint").alias("account_seq"),
        "partition_no",
        "record_offset",
    )


def stream_match_output_topics(
    spark: SparkSession,
    data_dir: str,
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Left join step messages to recommendations for the same account within a time tolerance.

    Without `drain`, the latest messages wait for the next run. With it, further input is an error.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    step_feed, reply_feed = matching.message_feeds(spark, run_dir, disorder)
    for feed, table_name, decode in (
        (step_feed, "step_messages", valid_step_messages),
        (reply_feed, "recommendation_messages", matching.decode_replies),
    ):
        messages = stream_table(spark, data_dir, table_name, at_once=True)
        replay(messages, "publish_time", feed, drain, decode=decode)
    hot_accounts = Table(spark, f"{run_dir}/busy_accounts")
    if not hot_accounts.exists():
        hot_accounts.replace(matching.find_hot_accounts(step_feed, reply_feed))
    joined = append_available_now(
        matching.match_topics(step_feed, reply_feed, hot_accounts.read()), run_dir
    )
    step_feed.retire()
    reply_feed.retire()
    return joined


def stream_feed_throughput(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute per-minute metrics for the input topic: deliveries, errors and bytes to fetch."""
    run_dir = resolve_run_dir(spark, work_dir)
    minute_metrics = Table(spark, f"{run_dir}/minutes", by_day=True)
    hour_partition = partition_by_hour(F.unix_seconds("minute_start"))
    query = consumers.start_feed_metering(
        announcement_topic(spark, data_dir).stream(),
        object_store(spark, data_dir),
        Table(spark, f"{run_dir}/messages", by_day=True, within_day=hour_partition),
        minute_metrics,
        Run.within(run_dir),
    )
    await_all(query)
    return minute_metrics.read().select(
        "minute_start",
        "n_deliveries",
        "n_messages",
        "n_invalid",
        "n_missing",
        "bytes_to_fetch",
    )
