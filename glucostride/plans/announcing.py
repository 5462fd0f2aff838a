"""Publish "file is ready" messages from the bucket listing without reading file contents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.jobs.announcer import Announcer
from glucostride.operators.manifest import record_files
from glucostride.operators.strict_json import with_fields
from glucostride.plans.inputs import BUCKET, FOLDER, N_SHARDS
from glucostride.sources.datasets import object_store
from glucostride.sources.topics import FolderTopic, open_topic
from glucostride.workspace import resolve_run_dir


def file_manifest(
    spark: SparkSession, data_dir: str, folder: str = FOLDER
) -> DataFrame:
    """List record files in all buckets, with the shard, account and time parsed from each name."""
    return record_files(object_store(spark, data_dir).objects(), folder).select(
        "bucket_name",
        "file_name",
        F.col("shard").cast("bigint"),
        F.col("account_offset").cast("bigint"),
        "file_epoch",
        "account_id",
        "size_bytes",
        "updated_at",
    )


def announce_fresh_files(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    n_shards: int = N_SHARDS,
    now: datetime = datetime(2025, 3, 9, 0, 0, 41, tzinfo=UTC),
    topic: str | None = None,
) -> DataFrame:
    """Announce the files that are fresh at `now`, and return the messages on the topic."""
    output_topic = open_topic(spark, resolve_run_dir(spark, topic))
    Announcer(
        object_store(spark, data_dir), output_topic, bucket, folder, n_shards
    ).announce_fresh(now)
    return with_fields(
        output_topic.read(), F.col("payload"), schemas.ANNOUNCEMENT_FIELDS
    ).select(
        "file_name", "account_id", "event_time", "bucket_name", "folder_name", "payload"
    )


def announce_each_minute(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    n_shards: int = N_SHARDS,
    first_mark: datetime = datetime(2025, 3, 8, 23, 0, tzinfo=UTC),
    last_mark: datetime = datetime(2025, 3, 9, 0, 59, tzinfo=UTC),
    now: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Announce each file once, at the first scheduled minute when it is present and fresh.

    Runs the schedule up to `now` (default: `last_mark`) and returns the log of announced files.
    `n_due` is the number of times a stateless announcer would have announced each file.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    topic = FolderTopic(spark, f"{run_dir}/announcements")
    announcer = Announcer(
        object_store(spark, data_dir), topic, bucket, folder, n_shards
    )
    announced_files = announcer.announce_due(
        run_dir, first_mark, last_mark, now or last_mark
    )
    return announced_files.select("file_name", "account_id", "announced_at", "n_due")
