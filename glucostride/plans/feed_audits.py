"""Data quality audits of the bucket, input topic and records, for feed operators."""

from pyspark.sql import DataFrame, SparkSession

from glucostride.analytics import feed, quality
from glucostride.operators.manifest import record_files
from glucostride.plans.inputs import BUCKET, FOLDER, usable_readings
from glucostride.sources.datasets import object_store, read_table
from glucostride.sources.table import Table
from glucostride.workspace import resolve_run_dir


def unpack_record_files(
    spark: SparkSession, data_dir: str, folder: str = FOLDER
) -> DataFrame:
    """Check each record file's gzip integrity and count its lines and readings."""
    return feed.check_files(
        record_files(object_store(spark, data_dir).objects(), folder)
    )


def announcement_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write announcements that yield no readings to a dead-letter table for repair and replay."""
    table = Table(spark, f"{resolve_run_dir(spark, work_dir)}/dead_letters")
    messages = read_table(spark, data_dir, "announcements")
    return table.replace(
        feed.find_dead_letters(messages, object_store(spark, data_dir))
    ).read()


def reconcile_files_announcements(
    spark: SparkSession, data_dir: str, folder: str = FOLDER
) -> DataFrame:
    """Find files that were never announced, announced more than once, or announced but missing."""
    objects = object_store(spark, data_dir).objects()
    return feed.reconcile_announcements(
        objects, read_table(spark, data_dir, "announcements"), folder
    )


def double_counted_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-minute step totals inflated by duplicate announcements and report the overcount."""
    messages = read_table(spark, data_dir, "announcements")
    return feed.find_double_counted_steps(messages, object_store(spark, data_dir))


def account_id_collisions(
    spark: SparkSession, data_dir: str, folder: str = FOLDER
) -> DataFrame:
    """Find devices whose account IDs collide because shard and offset are simply concatenated."""
    return feed.find_id_collisions(
        record_files(object_store(spark, data_dir).objects(), folder)
    )


def missing_minute_files(
    spark: SparkSession, data_dir: str, bucket: str = BUCKET, folder: str = FOLDER
) -> DataFrame:
    """Find ranges of consecutive minutes for which a device has no file in the bucket."""
    listing = object_store(spark, data_dir).listing(bucket, folder)
    return feed.find_missing_minutes(record_files(listing, folder))


def announcement_delay_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between file timestamps and their announcements for each shard."""
    return feed.compute_delays_by_shard(read_table(spark, data_dir, "announcements"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, steps and windows that each allowed-lateness setting would lose."""
    return quality.compute_late_data_loss(usable_readings(spark, data_dir))


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that devices send, to detect schema drift."""
    return quality.profile_fields(read_table(spark, data_dir, "record_lines"))


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with readings whose account doesn't match the account in the file name."""
    return quality.find_account_mismatches(read_table(spark, data_dir, "record_lines"))


def reading_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive null keys, invalid timestamps, suspect values and duplicates by arrival day."""
    return quality.compute_daily_quality(read_table(spark, data_dir, "readings"))
