"""Ingest readings from the bucket's gzip files. Invalid input goes to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions.file_names import strip_folder_prefix
from glucostride.jobs.rebuild import rebuild_summaries
from glucostride.operators.parsing import READING_COLUMNS
from glucostride.plans.inputs import BUCKET, FOLDER
from glucostride.sources.datasets import announcement_topic, object_store
from glucostride.sources.table import Table
from glucostride.streaming.ingestion import (
    Landing,
    start_announced_ingestion,
    start_folder_ingestion,
)
from glucostride.streaming.runtime import Run, await_all
from glucostride.workspace import resolve_run_dir


def ingest_announced_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each announced file once per message delivery, without deduplication."""
    landing = _land_announced(spark, data_dir, work_dir, each_file_once=False)
    return landing.readings.read().drop("day")


def ingest_each_file_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each announced file only once, so duplicate messages can't inflate step counts."""
    landing = _land_announced(spark, data_dir, work_dir, each_file_once=True)
    return landing.readings.read().drop("message_id", "publish_time", "day")


def ingestion_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the announced files and return all quarantined messages, objects and lines."""
    return _land_announced(
        spark, data_dir, work_dir, each_file_once=False
    ).quarantine.read()


def ingest_folder_files(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest every gzip file that appears in the folder, without relying on announcements."""
    run_dir = resolve_run_dir(spark, work_dir)
    landing = Landing(spark, run_dir)
    store = object_store(spark, data_dir)
    await_all(
        start_folder_ingestion(store, bucket, folder, landing, Run.within(run_dir))
    )
    file_name = strip_folder_prefix(F.col("object_name"), folder).alias("file_name")
    return landing.readings.read().select(file_name, "line_no", *READING_COLUMNS, "day")


def backfill_summary_from_bucket(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    output_table: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild the summary table from all record files, including those announced late or never."""
    run_dir = resolve_run_dir(spark, work_dir)
    output = Table(spark, output_table or f"{run_dir}/summaries", by_day=True)
    quarantine = Table(spark, f"{run_dir}/quarantine")
    rebuild_summaries(object_store(spark, data_dir), bucket, folder, output, quarantine)
    return output.read().drop("day")


def _land_announced(
    spark: SparkSession, data_dir: str, work_dir: str | None, each_file_once: bool
) -> Landing:
    run_dir = resolve_run_dir(spark, work_dir)
    landing = Landing(spark, run_dir)
    store = object_store(spark, data_dir)
    messages = announcement_topic(spark, data_dir).stream()
    await_all(
        start_announced_ingestion(
            messages, store, landing, Run.within(run_dir), each_file_once
        )
    )
    return landing
