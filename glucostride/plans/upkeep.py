"""Maintenance jobs for the reading archive and its derived tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.jobs import archive, recovery, retention, staging
from glucostride.operators.joins import union_all
from glucostride.operators.parsing import parse_lines
from glucostride.operators.readings import with_day
from glucostride.operators.windows import mean_level
from glucostride.plans.inputs import BUCKET, FOLDER, N_SHARDS, usable_readings
from glucostride.sources.datasets import read_table, table_path
from glucostride.sources.table import Table
from glucostride.workspace import resolve_run_dir


def compact_reading_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the archive into evenly sized files by day; return daily stats."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(spark, f"{run_dir}/archive", by_day=True)
    raw_df = read_table(spark, data_dir, "readings")
    archive.compact_readings(raw_df, table, Table(spark, f"{run_dir}/quarantine"))
    return archive.describe_days(table.read())


def merge_backfill_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded lines into a copy of the archive to correct readings and fill gaps."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = Table(spark, f"{run_dir}/archive", by_day=True)
    archive.initialize_archive(table, usable_readings(spark, data_dir))
    lines = read_table(spark, data_dir, "record_lines")
    archive.merge_backfill(table, lines, Table(spark, f"{run_dir}/quarantine"))
    return table.read().drop("day")


def refresh_backfilled_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update stored 10-minute step totals from the uploaded lines; return the changed windows."""
    totals = Table(
        spark, f"{resolve_run_dir(spark, work_dir)}/step_totals", by_day=True
    )
    readings = usable_readings(spark, data_dir)
    archive.initialize_step_totals(totals, readings)
    lines = read_table(spark, data_dir, "record_lines")
    return archive.refresh_step_totals(totals, readings, lines)


def recover_rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover readings from wrapped, concatenated or wrongly typed lines; quarantine the rest."""
    run_dir = resolve_run_dir(spark, work_dir)
    quarantine = Table(spark, f"{run_dir}/quarantine")
    recovered = Table(spark, f"{run_dir}/recovered", by_day=True)
    archive.quarantine_lines(
        parse_lines(read_table(spark, data_dir, "record_lines")), quarantine
    )
    recovery.recover_lines(quarantine, recovered)
    return recovered.read().drop("day")


def expire_raw_readings(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 3, 4, tzinfo=UTC),
    n_runs: int = 3,
    run_every: int = 2 * epoch.DAY,
    keep_seconds: int = epoch.DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply retention to a copy of the archive and return the 5-minute windows of both tiers.

    Each run rolls up the readings that have arrived by then and are over `keep_seconds` old. `tier`
    is 'folded' for the stored aggregates and 'raw' for readings still in the archive.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    raw, rollups = (
        Table(spark, f"{run_dir}/{name}", by_day=True) for name in ("archive", "folded")
    )
    if not raw.exists():
        raw.replace(with_day(usable_readings(spark, data_dir)))
    for run_index in range(n_runs):
        now = first_run + timedelta(seconds=run_index * run_every)
        retention.expire_readings(raw, rollups, now, keep_seconds)
    tiers = {"folded": rollups.read(), "raw": retention.aggregate_windows(raw.read())}
    combined = union_all(
        [df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()]
    )
    count_cols = ("n_readings", "total_steps", "n_levels")
    return combined.select(
        "tier", "account", "window_end", *count_cols, mean_level().alias("avg_glucose")
    )


def stage_archive_as_feed(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    n_shards: int = N_SHARDS,
    shift: int = 15 * epoch.DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the archive as per-minute gzip files, shifted `shift` seconds later; return file stats.

    The files go to the object table `<work_dir>/bucket_objects.parquet`, which the announcer and
    the monitor use as an object store. The stats are computed by reading the files back.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    objects = Table(spark, table_path(run_dir, "bucket_objects"))
    raw_df = read_table(spark, data_dir, "readings")
    quarantine = Table(spark, f"{run_dir}/quarantine")
    staging.stage_readings(raw_df, objects, quarantine, bucket, folder, n_shards, shift)
    return staging.describe_files(objects.read())
