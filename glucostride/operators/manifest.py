"""Select the record files that are due from a bucket listing and build their announcements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch, file_names
from glucostride.functions.payloads import build_announcement_payload


def is_record_file(folder: str) -> Column:
    """Check whether `object_name` is a record file in `folder`, not a marker or unrelated file."""
    object_name = F.col("object_name")
    return (
        object_name.startswith(f"{folder}/")
        & ~object_name.endswith("/")
        & file_names.is_record_name(file_names.strip_folder_prefix(object_name, folder))
    )


def record_files(objects: DataFrame, folder: str) -> DataFrame:
    """Return the record files in `folder`, with metadata parsed from their names.

    `shard` and `account_offset` stay strings because leading zeros distinguish devices.
    """
    file_name = file_names.strip_folder_prefix(F.col("object_name"), folder)
    return objects.filter(is_record_file(folder)).withColumns(
        {
            "folder_name": F.lit(folder),
            "file_name": file_name,
            "shard": file_names.shard_digits(file_name),
            "account_offset": file_names.offset_digits(file_name),
            "file_epoch": file_names.file_epoch(file_name),
            "account_id": file_names.account_id(file_name),
        }
    )


def filter_by_shards(files: DataFrame, n_shards: int) -> DataFrame:
    """Keep files whose shard is between 0 and `n_shards` - 1 and has no leading zeros."""
    shard_id = F.col("shard").try_cast("bigint")
    return files.filter(
        (shard_id < n_shards) & (shard_id.cast("string") == F.col("shard"))
    )


def filter_fresh_at(files: DataFrame, now: datetime) -> DataFrame:
    """Keep files that are fresh as of `now`, and set `announced_at` to that time."""
    is_fresh = file_names.is_fresh(F.col("file_epoch"), F.unix_seconds(F.lit(now)))
    return files.filter(is_fresh).withColumn("announced_at", F.lit(now))


def filter_due_between(
    files: DataFrame, first_tick: datetime, last_tick: datetime
) -> DataFrame:
    """Keep files that are both present and fresh at any tick of a per-minute schedule.

    `announced_at` is the first such tick and `n_due` is their count. A file's ticks form a
    contiguous range derived from `file_epoch` and `updated_at`, so one scan covers every tick.
    """
    file_epoch = F.col("file_epoch")
    earliest = F.greatest(
        F.lit(first_tick.timestamp()),
        file_epoch - epoch.MAX_LEAD_SECONDS,
        F.unix_micros("updated_at") / epoch.MICROS_PER_SECOND,
    )
    first_due = epoch.ceil_to(earliest, epoch.MINUTE)
    last_due = epoch.floor_to(
        F.least(F.unix_seconds(F.lit(last_tick)), file_epoch), epoch.MINUTE
    )
    return files.filter(first_due <= last_due).withColumns(
        {
            "announced_at": F.timestamp_seconds(first_due),
            "n_due": ((last_due - first_due) / epoch.MINUTE).cast("bigint") + 1,
        }
    )


def build_announcements(files: DataFrame) -> DataFrame:
    """Build one "file is ready" message per file, timestamped with its `announced_at` in UTC."""
    return files.withColumn(
        "event_time", epoch.format_iso_timestamp(F.col("announced_at"))
    ).select(
        F.col("announced_at").alias("publish_time"),
        build_announcement_payload().alias("payload"),
    )
