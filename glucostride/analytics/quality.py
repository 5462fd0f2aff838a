"""Data quality reports on record validity, completeness and timeliness."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch, file_names
from glucostride.functions.json_values import json_type
from glucostride.functions.measures import finite_or_null, in_sensor_range, total
from glucostride.operators.groups import aggregate_in_bounded_tasks
from glucostride.operators.joins import join_to
from glucostride.operators.parsing import valid_lines
from glucostride.operators.strict_json import with_members
from glucostride.workspace import materialize

WINDOW_SIZES = (300, 600)
LATENESS_THRESHOLDS = (0, 60, 300, 900, 3_600)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile the top-level field names and types of the lines that are JSON objects."""
    return (
        with_members(lines, F.col("raw_line"))
        .select("file_name", F.explode("members").alias("field_name", "value"))
        .groupBy(
            "field_name", json_type(F.col("value")).alias("json_type"), "file_name"
        )
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("n_lines"),
            F.count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
        )
    )


def find_account_mismatches(lines: DataFrame) -> DataFrame:
    """Find accounts in each file's readings that differ from the account id in the file name."""
    file_name = F.col("file_name")
    accounts = materialize(
        valid_lines(lines.filter(file_names.is_record_name(file_name)))
        .groupBy("file_name", "account")
        .agg(
            file_names.account_id(file_name).alias("file_account"),
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            total("steps_count").alias("total_steps"),
        )
    )
    files = accounts.groupBy("file_name").agg(F.sum("n_lines").alias("n_file_lines"))
    return join_to(
        accounts.filter(F.col("account") != F.col("file_account")), files, ["file_name"]
    )


def compute_daily_quality(raw_readings: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per arrival day. A row may fail several."""
    time = F.col("epoch_time")
    steps = F.col("steps_count")
    level = finite_or_null(F.col("glucose_level"))
    is_valid_time = epoch.is_plausible(time).eqNullSafe(True)
    violations = {
        "n_no_account": F.col("account").isNull(),
        "n_bad_time": ~is_valid_time,
        "n_ahead": is_valid_time & epoch.is_future_dated(time, F.col("received_at")),
        "n_no_steps": steps.isNull(),
        "n_negative_steps": steps < 0,
        "n_no_level": level.isNull(),
        "n_implausible_level": ~in_sensor_range(level),
    }
    columns = raw_readings.columns
    row_count = F.col("count")
    return (
        aggregate_in_bounded_tasks(
            raw_readings, columns, lambda df: df.groupBy(*columns).count()
        )
        .groupBy(epoch.utc_day(F.unix_seconds("received_at")).alias("day"))
        .agg(
            total(row_count).alias("n_rows"),
            *(
                total(F.when(cond, row_count)).alias(name)
                for name, cond in violations.items()
            ),
            total(row_count - 1).alias("n_repeats"),
        )
    )


def compute_late_data_loss(
    readings: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Count the readings, steps and windows lost for each window size and lateness threshold.

    All combinations are evaluated in one pass, and each produces a row even for empty input.
    """
    time = F.col("epoch_time")
    window_structs = [
        F.struct(F.lit(size).alias("size"), epoch.window_end(time, size).alias("end"))
        for size in window_sizes
    ]
    is_late = {
        t: epoch.is_late(F.col("received_at"), F.col("end"), t) for t in thresholds
    }

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        windowed = df.select("*", F.inline(F.array(window_structs)))
        return windowed.groupBy("account", "stretch", "size", "end").agg(
            F.count("*").alias("n"),
            *(F.count_if(is_late[t]).alias(f"dropped_{t}") for t in thresholds),
            *(
                F.sum(F.when(is_late[t], F.col("steps_count"))).alias(f"steps_{t}")
                for t in thresholds
            ),
        )

    # No window crosses a time bucket boundary, so each reading is shuffled once for all sizes.
    time_bucket = epoch.floor_to(
        time, min(math.lcm(*window_sizes), epoch.MAX_EPOCH_SECONDS)
    )
    bucketed = readings.withColumn("stretch", time_bucket)
    window_stats = aggregate_in_bounded_tasks(
        bucketed, ["account", "stretch"], aggregate_by_window
    )

    def build_loss_metrics(size: int, threshold: int) -> Column:
        dropped = F.col(f"dropped_{threshold}")
        per_window = {
            "n_readings": F.col("n"),
            "n_dropped": dropped,
            "steps_dropped": F.col(f"steps_{threshold}"),
            "n_windows": F.lit(1),
            "n_windows_hit": (dropped > 0).cast("int"),
            "n_windows_lost": (dropped == F.col("n")).cast("int"),
        }
        return F.struct(
            F.lit(size).alias("window_seconds"),
            F.lit(threshold).alias("lateness_seconds"),
            *(
                total(F.when(F.col("size") == size, value)).alias(name)
                for name, value in per_window.items()
            ),
        )

    metrics = F.array(
        [build_loss_metrics(size, t) for size, t in product(window_sizes, thresholds)]
    )
    return window_stats.agg(metrics.alias("settings")).select(F.inline("settings"))
