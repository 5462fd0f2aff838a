"""Maintenance jobs for the readings archive: compaction and backfill merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.joins import join_to, union_all
from glucostride.operators.parsing import READING_COLUMNS, parse_lines, valid_lines
from glucostride.operators.readings import filter_unusable, filter_usable, with_day
from glucostride.operators.windows import STEP_WINDOWS, step_totals
from glucostride.sources.parquet import prune_to_matching_days
from glucostride.sources.table import Table
from glucostride.workspace import materialize

READING_KEY = ["account", "epoch_time"]
LINE_KEY = ["file_name", "line_no"]


def compact_readings(raw_df: DataFrame, archive: Table, quarantine: Table) -> None:
    """Quarantine unusable rows and archive the rest deduplicated; `n_copies` counts exact copies."""
    quarantine.replace(filter_unusable(raw_df))
    deduplicated_df = (
        filter_usable(raw_df)
        .groupBy(*raw_df.columns)
        .agg(F.count("*").alias("n_copies"))
    )
    archive.replace(with_day(deduplicated_df))


def describe_days(compacted_df: DataFrame) -> DataFrame:
    """Return daily summary statistics for a compacted archive."""
    return compacted_df.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account").alias("n_accounts"),
        F.count("glucose_level").alias("n_levels"),
        total("steps_count").alias("total_steps"),
        total(F.col("n_copies") - 1).alias("n_removed"),
    )


def initialize_archive(archive: Table, readings: DataFrame) -> None:
    """Create an archive that supports backfills, if it doesn't already exist."""
    if not archive.exists():
        initial_df = readings.select(*READING_COLUMNS, F.lit("archive").alias("origin"))
        archive.replace(with_day(initial_df))


def quarantine_lines(parsed_df: DataFrame, quarantine: Table) -> None:
    """Upsert rejected lines into the quarantine table, so that reruns add no duplicates."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    quarantine.upsert(rejected_df.select(*LINE_KEY, "reason", "raw_line"), LINE_KEY)


def merge_backfill(archive: Table, lines: DataFrame, quarantine: Table) -> None:
    """Upsert uploaded lines into the archive, keyed by account and time.

    Only affected day partitions are read and rewritten. `origin` is set to 'updated' or 'inserted'.
    """
    is_valid = F.col("reason").isNull()
    rejected_text = F.when(~is_valid, F.col("raw_line"))
    parsed_df = materialize(parse_lines(lines).withColumn("raw_line", rejected_text))
    quarantine_lines(parsed_df, quarantine)

    backfill_df = materialize(with_day(_get_latest_lines(parsed_df.filter(is_valid))))
    archived_df = prune_to_matching_days(archive.read(), backfill_df).filter(
        F.col("origin") != "inserted"
    )
    archived_keys = archived_df.select(*READING_KEY)
    backfill_keys = backfill_df.select(*READING_KEY)
    matched_keys = join_to(
        archived_keys, backfill_keys, READING_KEY, "left_semi"
    ).distinct()
    changes_df = backfill_df.join(
        matched_keys.withColumn("origin", F.lit("updated")), READING_KEY, "left"
    )
    archive.upsert(changes_df.fillna({"origin": "inserted"}), READING_KEY)


def initialize_step_totals(totals: Table, readings: DataFrame) -> None:
    """Create the table of 10-minute step totals, if it doesn't already exist."""
    if not totals.exists():
        totals.replace(
            _to_totals_rows(step_totals(readings, STEP_WINDOWS.period), "total_steps")
        )


def refresh_step_totals(
    totals: Table, readings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Upsert the windows where uploads add missing readings, and return their old and new totals.

    Affected windows are recomputed rather than incremented, so applying a backfill is idempotent.
    `lines` must therefore contain all uploads that aren't in `readings` yet.
    """
    window_key = ["account", "window_end"]
    window_end = F.timestamp_seconds(
        epoch.window_end(F.col("epoch_time"), STEP_WINDOWS.period)
    )
    uploaded_df = materialize(
        _get_latest_lines(valid_lines(lines)).select(
            *READING_KEY,
            window_end.alias("window_end"),
            F.col("steps_count").alias("uploaded")
        )
    )
    archived_df = readings.select(
        *READING_KEY,
        window_end.alias("window_end"),
        F.zeroifnull("steps_count").alias("archived")
    )
    affected_df = join_to(
        archived_df, uploaded_df.select(*window_key).distinct(), window_key, "left_semi"
    )
    steps_by_timestamp = (
        union_all([affected_df, uploaded_df])
        .groupBy(*window_key, "epoch_time")
        .agg(F.sum("archived").alias("archived"), F.sum("uploaded").alias("uploaded"))
    )
    changes_df = steps_by_timestamp.groupBy(*window_key).agg(
        F.count_if(F.col("archived").isNull()).alias("n_added"),
        F.sum("archived").alias("old_steps"),
        total(F.coalesce("archived", "uploaded")).alias("new_steps"),
    )
    changes_df = materialize(changes_df.filter(F.col("n_added") > 0))
    totals.upsert(_to_totals_rows(changes_df, "new_steps"), window_key)
    return changes_df


def _get_latest_lines(valid_df: DataFrame) -> DataFrame:
    """Return the last line for each account and time, ordered by file name and line number."""
    latest = F.max(F.struct(*LINE_KEY, "steps_count", "glucose_level")).alias("latest")
    return (
        valid_df.groupBy(*READING_KEY)
        .agg(latest)
        .select(*READING_KEY, "latest.steps_count", "latest.glucose_level")
    )


def _to_totals_rows(windows_df: DataFrame, steps_column: str) -> DataFrame:
    day = epoch.utc_day(F.unix_seconds("window_end")).alias("day")
    return windows_df.select(
        "account", "window_end", F.col(steps_column).alias("total_steps"), day
    )
