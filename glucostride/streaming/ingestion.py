"""Ingest readings from gzip files, triggered by announcements or by watching a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucostride import schemas, settings
from glucostride.functions import epoch
from glucostride.functions.file_names import file_epoch, strip_folder_prefix
from glucostride.operators.joins import union_all
from glucostride.operators.parsing import parse_announcements
from glucostride.operators.readings import with_day
from glucostride.operators.unpacking import read_files
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.object_stores import OBJECT_KEY, ObjectStore
from glucostride.sources.table import Table, partition_by_hour
from glucostride.streaming.feed import Feed
from glucostride.streaming.replay import make_span_writer
from glucostride.streaming.runtime import Run
from glucostride.workspace import cached


class Landing:
    """The ingestion output tables under a common base path.

    `readings` is partitioned by day and can be read as a stream. `quarantine` holds invalid
    messages, missing or unreadable objects and malformed lines, each with a rejection reason.
    `loaded` tracks processed objects when file deduplication is enabled. For watermarked window
    aggregations, pass a `feed` to write the readings there instead.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed | None = None):
        self.readings = feed or BatchLog(
            spark, f"{path}/readings", schemas.LANDED_READINGS
        )
        self.quarantine = BatchLog(spark, f"{path}/quarantine", schemas.QUARANTINE)
        self.loaded = Table(
            spark,
            f"{path}/loaded",
            by_day=True,
            within_day=partition_by_hour(_file_time()),
        )

    def land(self, lines: DataFrame, batch_id: str, *other_rejects: DataFrame) -> None:
        """Route the cached output of `read_files` to the readings and quarantine tables."""
        is_rejected = F.col("reason").isNotNull()
        self.quarantine.append(
            union_all([lines.filter(is_rejected), *other_rejects]), batch_id
        )
        self.readings.append(with_day(lines.filter(~is_rejected)), batch_id)


def start_announced_ingestion(
    announcements: DataFrame,
    store: ObjectStore,
    landing: Landing,
    run: Run,
    each_file_once: bool = False,
) -> StreamingQuery:
    """Start a query that ingests the readings from every announced file.

    A file is ingested each time its announcement is delivered, or only the first time if
    `each_file_once` is set. A missing or unreadable object is retried on its next announcement.
    A backlog is processed in bounded spans, earliest announcements first.
    """

    def ingest_batch(messages: DataFrame, batch_id: str) -> None:
        with cached(_parse_fetch_requests(messages)) as requests:
            invalid_requests = requests.filter(F.col("reason").isNotNull())
            deliveries = requests.filter(F.col("reason").isNull()).drop(
                "reason", "raw_text"
            )
            if each_file_once:
                deliveries = _first_deliveries(deliveries, landing.loaded)
            with cached(store.read_lines(deliveries)) as lines:
                landing.land(lines, batch_id, invalid_requests)
                if each_file_once:
                    # Mark files as loaded last, so a retry of a failed batch selects the same files.
                    readable_lines = lines.filter(F.col("file_status") == "ok")
                    loaded_files = _with_file_day(
                        readable_lines.select(*OBJECT_KEY).distinct()
                    )
                    landing.loaded.upsert(loaded_files, OBJECT_KEY)

    max_files = settings.max_batch_files(announcements.sparkSession)
    return run.start(
        announcements,
        make_span_writer(ingest_batch, run, "publish_time", max_rows=max_files),
    )


def start_folder_ingestion(
    store: ObjectStore, bucket: str, folder: str, landing: Landing, run: Run
) -> StreamingQuery:
    """Start a query that ingests each new `.gz` file in a folder, excluding subfolders."""
    file_name = strip_folder_prefix(F.col("object_name"), folder)

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_objects = store.appeared(batch_df, f"{run.checkpoint}/seen", batch_id)
        files = new_objects.filter(file_name.endswith(".gz") & ~file_name.contains("/"))
        if not files.isEmpty():
            objects = store.with_content(files).select(*OBJECT_KEY, "gz_bytes")
            with cached(read_files(objects)) as lines:
                landing.land(lines, batch_id)

    return run.start(store.watch(bucket, folder), ingest_batch)


def _parse_fetch_requests(messages: DataFrame) -> DataFrame:
    """Parse each announcement into an object key, or a rejection `reason` if it is invalid."""
    is_invalid = F.col("status") != "ok"
    return parse_announcements(messages).select(
        "message_id",
        "publish_time",
        *OBJECT_KEY,
        F.when(is_invalid, F.concat(F.lit("message_"), "status")).alias("reason"),
        F.when(is_invalid, F.make_valid_utf8("payload")).alias("raw_text"),
    )


def _first_deliveries(deliveries: DataFrame, loaded_table: Table) -> DataFrame:
    earliest = F.min(F.struct("publish_time", "message_id")).alias("first")
    deduplicated = (
        deliveries.groupBy(*OBJECT_KEY).agg(earliest).select(*OBJECT_KEY, "first.*")
    )
    if not loaded_table.exists():
        return deduplicated
    loaded_files = loaded_table.read_keys(
        _with_file_day(deduplicated.select(*OBJECT_KEY))
    )
    return deduplicated.join(loaded_files, OBJECT_KEY, "left_anti")


def _with_file_day(objects: DataFrame) -> DataFrame:
    """Derive `day` from the file name, so lookups scan only the batch's hourly partitions."""
    return objects.withColumn("day", epoch.utc_day(_file_time()))


def _file_time() -> Column:
    epoch_time = file_epoch(F.substring_index("object_name", "/", -1))
    return F.when(epoch.is_plausible(epoch_time), epoch_time).otherwise(0)
