"""Stream-stream join of step and recommendation messages by account, within a time tolerance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions import epoch
from glucostride.operators import parsing
from glucostride.streaming.feed import (
    DEFAULT_OUT_OF_ORDER_SECONDS,
    Feed,
    arrival_time_clock,
    with_expiry_time,
)

MATCH_TOLERANCE = 300

# Cap the broadcast size and the replication factor of recommendations. Neither cap drops matches.
_MAX_HOT_ACCOUNTS = 10_000
_MAX_SALTS = 1_000

_MESSAGE_COLUMNS = ("message_id", "publish_time", "account")


def message_feeds(
    spark: SparkSession,
    work_dir: str,
    out_of_order_seconds: int = DEFAULT_OUT_OF_ORDER_SECONDS,
) -> tuple[Feed, Feed]:
    """Create the feeds for decoded step and recommendation messages. Either may lag the other.

    A message delivered more than `out_of_order_seconds` out of order goes to its feed's side table.
    """
    clock = arrival_time_clock("publish_time", out_of_order_seconds)
    late_reason = F.when(~_is_on_time(), "out_of_order")
    base_schema = "message_id bigint, publish_time timestamp, account string"
    value_schemas = {
        "steps": "total_steps bigint",
        "replies": "avg_glucose double, refused boolean",
    }
    step_feed, reply_feed = (
        Feed(
            spark,
            f"{work_dir}/{name}",
            f"{base_schema}, {value_schema}",
            clock,
            late_reason,
        )
        for name, value_schema in value_schemas.items()
    )
    return step_feed, reply_feed


def decode_replies(messages: DataFrame) -> DataFrame:
    """Decode valid recommendation messages and flag model refusals as `refused`."""
    valid_messages = parsing.valid_recommendation_messages(messages)
    return valid_messages.withColumn("refused", F.col("recommendation") == "")


def find_hot_accounts(
    step_feed: Feed, reply_feed: Feed, tolerance: int = MATCH_TOLERANCE
) -> DataFrame:
    """Return skewed accounts with too many join pairs for one task, and the `n_salts` each needs."""
    step_counts, reply_counts = (
        bucketed.groupBy("account", "stretch").agg(F.count("*").alias(count_col))
        for count_col, bucketed in (
            ("n_steps", _with_time_bucket(step_feed.read(), tolerance)),
            ("n_replies", _explode_time_buckets(reply_feed.read(), tolerance)),
        )
    )
    max_pairs = F.max(F.col("n_steps").cast("double") * F.col("n_replies"))
    required_salts = F.ceil(
        max_pairs / settings.max_group_rows(step_counts.sparkSession)
    )
    return (
        step_counts.join(reply_counts, ["account", "stretch"])
        .groupBy("account")
        .agg(F.least(required_salts, F.lit(_MAX_SALTS)).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
        .orderBy(F.desc("n_salts"))
        .limit(_MAX_HOT_ACCOUNTS)
    )


def match_topics(
    step_feed: Feed,
    reply_feed: Feed,
    hot_accounts: DataFrame,
    tolerance: int = MATCH_TOLERANCE,
) -> DataFrame:
    """Left join each step message to its account's recommendations within `tolerance` seconds.

    An unmatched step message is emitted with nulls once the watermark rules out a match. Joining
    on account and time bucket limits comparisons to messages close in time. For `hot_accounts`,
    step messages are salted and recommendations are replicated to every salt. `hot_accounts` must
    not change for the lifetime of the stream's checkpoint.
    """
    n_salts = F.coalesce("n_salts", F.lit(1))

    def with_salt(messages: DataFrame, salt: Column) -> DataFrame:
        return messages.join(F.broadcast(hot_accounts), "account", "left").withColumn(
            "salt", salt
        )

    steps = _with_time_bucket(
        _deduplicate_messages(step_feed, "total_steps"), tolerance
    )
    steps = with_salt(steps, F.pmod(F.xxhash64("message_id"), n_salts))
    replies = _explode_time_buckets(
        _deduplicate_messages(reply_feed, "avg_glucose", "refused"), tolerance
    )
    replies = with_salt(replies, F.explode(F.sequence(F.lit(0), n_salts - 1)))

    margin = F.expr(f"INTERVAL {tolerance:d} SECONDS")
    step_time = F.col("step.publish_time")
    join_conditions = [
        *(
            F.col(f"step.{key}") == F.col(f"reply.{key}")
            for key in ("account", "stretch", "salt")
        ),
        F.col("reply.publish_time").between(step_time - margin, step_time + margin),
    ]
    return (
        steps.alias("step")
        .join(replies.alias("reply"), join_conditions, "left")
        .select(
            F.col("step.message_id").alias("step_id"),
            F.col("reply.message_id").alias("recommendation_id"),
            "step.account",
            F.col("total_steps").alias("steps_10m"),
            "avg_glucose",
            "refused",
        )
    )


def _is_on_time() -> Column:
    return F.col("publish_time") > F.col("clock")


def _deduplicate_messages(feed: Feed, *value_cols: str) -> DataFrame:
    """Deduplicate with groupBy, which combines rows before the shuffle, unlike streaming dropDuplicates."""
    on_time = feed.stream(*_MESSAGE_COLUMNS, *value_cols).filter(_is_on_time())
    # Recompute the timestamp, because Spark may optimize away a plain alias and its watermark.
    publish_time = F.timestamp_micros(F.unix_micros("publish_time"))
    watermarked = with_expiry_time(on_time, "publish_time", publish_time)
    return watermarked.groupBy(*_MESSAGE_COLUMNS, *value_cols).count().drop("count")


def _with_time_bucket(messages: DataFrame, tolerance: int) -> DataFrame:
    time_bucket = epoch.floor_to(F.unix_seconds("publish_time"), 2 * tolerance)
    return messages.withColumn("stretch", time_bucket)


def _explode_time_buckets(messages: DataFrame, tolerance: int) -> DataFrame:
    publish_epoch = F.unix_seconds("publish_time")
    time_buckets = (
        epoch.floor_to(publish_epoch + sign * tolerance, 2 * tolerance)
        for sign in (-1, 1)
    )
    return messages.withColumn("stretch", F.explode(F.array(*time_buckets)))
