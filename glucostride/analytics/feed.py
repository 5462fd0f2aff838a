"""Audits of the live feed's files and announcements, and reconciliation between the two."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch, file_names
from glucostride.functions.measures import total
from glucostride.operators.groups import exact_percentiles
from glucostride.operators.joins import join_to, union_all
from glucostride.operators.manifest import is_record_file
from glucostride.operators.parsing import parse_announcements, valid_announcements
from glucostride.operators.unpacking import read_files
from glucostride.operators.windows import STEP_WINDOWS
from glucostride.sources.object_stores import OBJECT_KEY, ObjectStore
from glucostride.workspace import materialize

DEVICE_KEY = ["shard", "account_offset"]


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's gzip integrity status, line count and valid reading count."""
    reading_time = F.when(F.col("reason").isNull(), F.col("epoch_time"))
    return (
        read_files(files.select(*OBJECT_KEY, "gz_bytes"))
        .groupBy(*OBJECT_KEY, F.col("file_status").alias("status"), "n_bytes")
        .agg(
            F.count("line_no").alias("n_lines"),
            F.count(reading_time).alias("n_valid"),
            F.min(reading_time).alias("first_time"),
            F.max(reading_time).alias("last_time"),
        )
    )


def find_dead_letters(announcements: DataFrame, store: ObjectStore) -> DataFrame:
    """Return messages that yield no valid reading, with the reason. Each object is read once."""
    deduplicated = announcements.groupBy(*announcements.columns).agg(
        F.count("*").alias("n_deliveries")
    )
    messages = materialize(parse_announcements(deduplicated))
    is_valid = F.col("status") == "ok"
    error_reason = (
        F.when(F.bool_or(F.col("reason") == "missing_object"), "missing_object")
        .when(F.bool_or(F.col("file_status") != "ok"), "unreadable_object")
        .when(F.bool_and(F.col("reason").isNotNull()), "no_valid_line")
    )
    object_keys = messages.filter(is_valid).select(*OBJECT_KEY).distinct()
    errors = (
        store.read_lines(object_keys)
        .groupBy(*OBJECT_KEY)
        .agg(error_reason.alias("reason"))
    )
    with_errors = join_to(
        messages.filter(is_valid), materialize(errors.dropna()), OBJECT_KEY
    )
    invalid = messages.filter(~is_valid).withColumn("reason", F.lit("invalid_message"))
    return (
        with_errors.filter(F.col("reason").isNotNull())
        .unionByName(invalid)
        .select("message_id", "reason", "publish_time", "payload", "n_deliveries")
    )


def reconcile_announcements(
    objects: DataFrame, announcements: DataFrame, folder: str
) -> DataFrame:
    """Find unannounced record files, duplicate announcements, and announced but missing objects."""
    announced = (
        valid_announcements(announcements)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("message_id").alias("n_messages"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
    )
    listed = objects.select(*OBJECT_KEY, is_record_file(folder).alias("is_record_file"))
    status = (
        F.when(F.col("is_record_file").isNull(), "missing")
        .when(F.col("is_record_file") & (F.col("n_deliveries") == 0), "unannounced")
        .when(F.col("n_messages") > 1, "reannounced")
        .when(F.col("n_deliveries") > 1, "redelivered")
    )
    count_cols = ["n_deliveries", "n_messages"]
    return (
        listed.join(announced, OBJECT_KEY, "full")
        .fillna(0, count_cols)
        .select(
            *OBJECT_KEY,
            status.alias("status"),
            *count_cols,
            "first_published",
            "last_published",
        )
        .filter(F.col("status").isNotNull())
    )


def find_double_counted_steps(
    announcements: DataFrame, store: ObjectStore
) -> DataFrame:
    """Find 10-minute step totals inflated by duplicate file deliveries.

    Each object is read once and weighted by its delivery count, so duplicates aren't materialized.
    """
    n_deliveries = F.col("count")
    steps = F.col("steps_count")
    deliveries = materialize(
        valid_announcements(announcements).groupBy(*OBJECT_KEY).count()
    )
    window_end = F.timestamp_seconds(
        epoch.window_end(F.col("epoch_time"), STEP_WINDOWS.period)
    )
    return (
        store.read_lines(deliveries)
        .filter(F.col("reason").isNull())
        .groupBy("account", window_end.alias("window_end"))
        .agg(
            total(steps * n_deliveries).alias("steps_delivered"),
            total(steps).alias("steps_once"),
            F.sum(n_deliveries - 1).alias("extra_lines"),
        )
        .filter(F.col("extra_lines") > 0)
    )


def find_id_collisions(files: DataFrame) -> DataFrame:
    """Find devices whose shard and offset concatenate to the same account id as another device."""
    devices = files.groupBy("account_id", *DEVICE_KEY).agg(
        F.count("*").alias("n_files"),
        F.min("file_epoch").alias("first_epoch"),
        F.max("file_epoch").alias("last_epoch"),
    )
    # An id splits into shard and offset in at most 18 ways, so the window partitions are tiny.
    n_devices = F.count("*").over(Window.partitionBy("account_id")).alias("n_devices")
    return devices.select(
        "account_id", *DEVICE_KEY, n_devices, "n_files", "first_epoch", "last_epoch"
    ).filter(F.col("n_devices") > 1)


def find_missing_minutes(files: DataFrame) -> DataFrame:
    """Find runs of missing minutes between consecutive files from the same device.

    Gaps are detected within each day and then between days, so no task gets all a device's files.
    """
    minute = F.col("minute")
    start = F.col("start")
    end = F.col("first")

    def find_gaps(spans: DataFrame, *partition_cols: str) -> DataFrame:
        previous = F.lag("last").over(
            Window.partitionBy(*DEVICE_KEY, *partition_cols).orderBy("first")
        )
        return spans.withColumn("start", previous + epoch.MINUTE).filter(start < end)

    minutes = (
        files.filter(epoch.is_plausible(F.col("file_epoch")))
        .select(
            *DEVICE_KEY,
            epoch.floor_to(F.col("file_epoch"), epoch.MINUTE).alias("minute"),
        )
        .distinct()
        .withColumns({"day": epoch.utc_day(minute), "first": minute, "last": minute})
    )
    days = minutes.groupBy(*DEVICE_KEY, "day").agg(
        F.min(minute).alias("first"), F.max(minute).alias("last")
    )
    return union_all([find_gaps(minutes, "day"), find_gaps(days)]).select(
        *DEVICE_KEY,
        F.timestamp_seconds(start).alias("gap_start"),
        F.timestamp_seconds(end).alias("gap_end"),
        ((end - start) / epoch.MINUTE).cast("bigint").alias("n_minutes"),
    )


def compute_delays_by_shard(announcements: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from a file's timestamp to its announcement, per shard."""
    file_name = F.col("file_name")
    publish_epoch = F.unix_seconds("publish_time")
    file_epoch = file_names.file_epoch(file_name)
    delays = materialize(
        valid_announcements(announcements)
        .filter(file_names.is_record_name(file_name))
        .select(
            "message_id",
            file_names.shard_digits(file_name).try_cast("bigint").alias("shard"),
            (publish_epoch - file_epoch).alias("delay"),
            file_names.is_fresh(file_epoch, publish_epoch).alias("fresh"),
        )
        .distinct()
        .drop("message_id")
    )
    percentiles = {"p50_delay": 50, "p95_delay": 95}
    shard_stats = exact_percentiles(
        delays,
        ["shard"],
        "delay",
        percentiles,
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(~F.col("fresh")).alias("n_not_fresh"),
    )
    return shard_stats.withColumnRenamed("count", "n_messages").select(
        "shard", "n_messages", "min_delay", *percentiles, "max_delay", "n_not_fresh"
    )
