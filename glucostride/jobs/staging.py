"""Convert archived readings back into the per-minute gzip files that devices upload."""

import gzip

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride import schemas, settings
from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.groups import (
    running_sums,
    split_by_size,
    estimate_task_count,
)
from glucostride.operators.joins import estimate_key_counts, join_to
from glucostride.operators.readings import filter_unusable, filter_usable
from glucostride.operators.unpacking import read_files
from glucostride.sources.table import Table
from glucostride.workspace import materialize

_FILE_KEY = ["device", "minute"]
# Gzip's maximum compression ratio is about 1000:1, so these files expand to a few megabytes at most.
_SMALL_FILE_BYTES = 4096


def stage_readings(
    raw: DataFrame,
    objects: Table,
    quarantine: Table,
    bucket: str,
    folder: str,
    n_shards: int,
    shift_seconds: int,
) -> None:
    """Overwrite `objects` with one record file per account and minute, shifted by `shift_seconds`.

    Accounts are numbered in sort order and assigned to shards round-robin. Each file's upload time
    is set just early enough for it to be announced. `quarantine` is overwritten with the readings
    that are unusable before or after the shift.
    """
    time = F.col("epoch_time") + shift_seconds
    readings = filter_usable(raw)
    out_of_range = readings.filter(~epoch.is_plausible(time)).withColumn(
        "reason", F.lit("bad_shift")
    )
    quarantine.replace(filter_unusable(raw).unionByName(out_of_range))

    shifted = readings.filter(epoch.is_plausible(time)).withColumn("time", time)
    records = join_to(shifted, _assign_device_numbers(shifted), ["account"]).select(
        "device",
        epoch.floor_to(time, epoch.MINUTE).alias("minute"),
        *schemas.RECORD_FIELDS
    )
    n_tasks = estimate_task_count(raw.sparkSession, raw.count())
    device, minute = map(F.col, _FILE_KEY)
    name_parts = (F.lit(folder), device % n_shards, F.floor(device / n_shards), minute)
    objects.replace(
        _compress_files(records, n_tasks).select(
            F.lit(bucket).alias("bucket_name"),
            F.format_string("%s/records_%d_%d_%d.gz", *name_parts).alias("object_name"),
            F.octet_length("gz_bytes").cast("bigint").alias("size_bytes"),
            F.timestamp_seconds(minute - epoch.MAX_LEAD_SECONDS).alias("updated_at"),
            "gz_bytes",
        )
    )


def describe_files(objects: DataFrame) -> DataFrame:
    """Decompress and parse staged files, and compute summary statistics for each.

    Small files are parsed in the task that reads them, so only their parsed values are shuffled,
    and only once.
    """

    def select_content(condition: Column) -> DataFrame:
        return objects.filter(condition).select("object_name", "gz_bytes")

    def summarise(lines: DataFrame) -> DataFrame:
        return lines.groupBy("object_name", "account").agg(
            F.count("*").alias("n_lines"),
            F.min("epoch_time").alias("first_time"),
            F.max("epoch_time").alias("last_time"),
            total("steps_count").alias("total_steps"),
            F.avg("glucose_level").alias("avg_glucose"),
        )

    is_small = F.col("size_bytes") <= _SMALL_FILE_BYTES
    n_tasks = estimate_task_count(objects.sparkSession, objects.count())
    small_file_lines = read_files(select_content(is_small), deal_out=False).repartition(
        n_tasks, "object_name"
    )
    return summarise(small_file_lines).unionByName(
        summarise(read_files(select_content(~is_small)))
    )


def _assign_device_numbers(readings: DataFrame) -> DataFrame:
    accounts = readings.select("account").distinct().withColumn("one", F.lit(1))
    numbered = running_sums(accounts, [], "account", ["one"])
    return materialize(
        numbered.select("account", (F.col("one_so_far") - 1).alias("device"))
    )


def _compress_files(records: DataFrame, n_tasks: int) -> DataFrame:
    """Compress each file's records into `gz_bytes`.

    Oversized files are compressed across multiple tasks as concatenated gzip members. Other records
    are shuffled before JSON serialisation, into partitions small enough to sort without spilling.
    """
    small, oversized = split_by_size(
        records, _FILE_KEY, materialize(estimate_key_counts(records, _FILE_KEY))
    )
    files = _build_gzip_members(small.repartition(n_tasks, *_FILE_KEY))
    if oversized is None:
        return files
    max_rows = F.lit(settings.max_group_rows(records.sparkSession))
    chunks = oversized.withColumn(
        "n", F.call_function("div", F.monotonically_increasing_id(), max_rows)
    )
    large_files = (
        _build_gzip_members(chunks, "n")
        .groupBy(*_FILE_KEY)
        .agg(F.listagg("gz_bytes").alias("gz_bytes"))
    )
    return files.unionByName(large_files)


def _build_gzip_members(records: DataFrame, *extra_keys: str) -> DataFrame:
    line = F.to_json(F.struct(*schemas.RECORD_FIELDS), {"ignoreNullFields": "false"})
    text = F.concat(F.array_join(F.collect_list(line), "\n"), F.lit("\n"))
    texts = records.groupBy(*_FILE_KEY, *extra_keys).agg(
        text.cast("binary").alias("text")
    )
    return texts.select(*_FILE_KEY, _gzip_compress(F.col("text")).alias("gz_bytes"))


def _gzip_compress(content: Column) -> Column:
    def compress_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [gzip.compress(text.as_py(), 6, mtime=0) for text in texts], pa.binary()
        )

    return F.arrow_udf(compress_batch, "binary")(content)
