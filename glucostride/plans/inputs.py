"""Shared job inputs and the default location of the live feed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from glucostride import schemas
from glucostride.operators.parsing import READING_COLUMNS
from glucostride.operators.readings import filter_usable
from glucostride.operators.windows import SUMMARY_WINDOWS
from glucostride.sources.datasets import read_table, stream_table
from glucostride.streaming.feed import Feed, ClockStrategy
from glucostride.streaming.replay import replay
from glucostride.streaming.windows import late_reason

BUCKET = "wearable-feed"
FOLDER = "data"
N_SHARDS = 32


def usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings that have an account and a plausible timestamp."""
    return filter_usable(read_table(spark, data_dir, "readings"))


def reading_stream(
    spark: SparkSession, data_dir: str, at_once: bool = False
) -> DataFrame:
    """Return the usable readings as a stream; see `stream_parquet` for `at_once`."""
    return filter_usable(stream_table(spark, data_dir, "readings", at_once))


def reading_feed(
    spark: SparkSession,
    work_dir: str,
    clock: ClockStrategy,
    arrival_time: Column,
    lateness: int,
) -> Feed:
    """Build a feed for the summary windows. Late readings go to `<work_dir>/feed/late`."""
    reason = late_reason(arrival_time, [SUMMARY_WINDOWS.period], lateness)
    return Feed(spark, f"{work_dir}/feed", schemas.READINGS, clock, reason)


@contextmanager
def replayed_readings(
    spark: SparkSession, data_dir: str, feed: Feed, drain: bool, min_spans: int = 1
) -> Iterator[DataFrame]:
    """Replay new readings into a feed and yield its stream, which the block must fully consume."""
    replay(
        reading_stream(spark, data_dir, at_once=True),
        "received_at",
        feed,
        drain,
        min_spans,
    )
    yield feed.stream(*READING_COLUMNS, "received_at")
    feed.retire()
