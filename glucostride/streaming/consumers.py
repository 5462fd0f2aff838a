"""Streaming topic consumers that load messages and compute delivery metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucostride import settings
from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators import parsing
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.object_stores import OBJECT_KEY, ObjectStore
from glucostride.sources.table import Table
from glucostride.streaming.replay import make_span_writer
from glucostride.streaming.runtime import Run
from glucostride.workspace import cached

# Redeliveries keep the original publish time, which locates the partition of earlier deliveries.
_MESSAGE_KEY = ["message_id", "publish_time"]
_DELIVERY_COUNTS = ("n_deliveries", "n_invalid", "n_missing", "bytes_to_fetch")


def start_recommendation_loading(
    messages: DataFrame, table: Table, quarantine: BatchLog, run: Run
) -> StreamingQuery:
    """Upsert recommendation messages into a table. A redelivery only replaces its own row."""

    def load_batch(deliveries: DataFrame, batch_id: str) -> None:
        parsed_df = parsing.parse_recommendation_messages(deliveries)
        invalid_payload = F.when(~F.col("valid"), F.make_valid_utf8("payload"))
        with cached(
            parsed_df.withColumn("raw_text", invalid_payload).drop("payload")
        ) as decoded_df:
            invalid_df = decoded_df.filter(~F.col("valid")).withColumn(
                "reason", F.lit("invalid_message")
            )
            quarantine.append(invalid_df, batch_id)
            valid_df = decoded_df.filter("valid").drop("valid", "raw_text").distinct()
            table.upsert(_with_publish_day(valid_df), _MESSAGE_KEY, batch_id)

    return run.start(messages, load_batch)


def start_feed_metering(
    announcements: DataFrame,
    store: ObjectStore,
    message_table: Table,
    minute_table: Table,
    run: Run,
) -> StreamingQuery:
    """Maintain per-minute input topic counts in `minute_table`, with no limit on lateness.

    `message_table` stores per-message counts so that a redelivery is never counted as a new
    message. Only the minutes affected by a batch are re-aggregated.
    """
    minute_key = ["minute_start", "day"]
    upsert_key = [*_MESSAGE_KEY, *minute_key]
    sums = [total(name).alias(name) for name in _DELIVERY_COUNTS]

    def update_metrics(deliveries: DataFrame, batch_id: str) -> None:
        parsed_df = parsing.parse_announcements(deliveries)
        with (
            cached(parsed_df.groupBy(*_MESSAGE_KEY, *OBJECT_KEY).count()) as messages,
            cached(_delivery_counts(messages, store)) as counts,
        ):
            message_table.upsert(
                counts,
                upsert_key,
                batch_id,
                lambda df: df.groupBy(*upsert_key).agg(*sums),
            )
            affected_df = message_table.read_keys(counts.select(*minute_key).distinct())
            totals = affected_df.groupBy(*minute_key).agg(
                F.count("*").alias("n_messages"), *sums
            )
            minute_table.upsert(totals, minute_key, batch_id)

    max_files = settings.max_batch_files(announcements.sparkSession)
    return run.start(
        announcements,
        make_span_writer(update_metrics, run, "publish_time", max_rows=max_files),
    )


def _delivery_counts(messages: DataFrame, store: ObjectStore) -> DataFrame:
    """Compute each message's contribution to the per-minute metrics from its delivery `count`."""
    count = F.col("count")
    size = F.col("size_bytes")
    is_valid = F.col("object_name").isNotNull()
    sized_df = store.fetch(messages.filter(is_valid), content=False)
    counts = sized_df.unionByName(
        messages.filter(~is_valid), allowMissingColumns=True
    ).select(
        *_MESSAGE_KEY,
        epoch.floor_timestamp(F.col("publish_time"), epoch.MINUTE).alias(
            "minute_start"
        ),
        count.alias("n_deliveries"),
        F.when(~is_valid, count).alias("n_invalid"),
        F.when(is_valid & size.isNull(), count).alias("n_missing"),
        (count * size).alias("bytes_to_fetch"),
    )
    return _with_publish_day(counts)


def _with_publish_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("day", epoch.utc_day(F.unix_seconds("publish_time")))
