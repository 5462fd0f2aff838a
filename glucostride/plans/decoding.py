"""Parse raw lines and messages into typed rows, with rejection reasons for invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.jobs.archive import quarantine_lines
from glucostride.operators import parsing
from glucostride.operators.windows import STEP_WINDOWS
from glucostride.sources.datasets import read_table
from glucostride.sources.table import Table
from glucostride.workspace import resolve_run_dir


def parse_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input topic delivery into its validation status, event time and object path."""
    return parsing.parse_announcements(
        read_table(spark, data_dir, "announcements")
    ).select(
        "message_id", "status", "account_id", "event_time", "bucket_name", "object_name"
    )


def parse_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines and return the valid readings with an `event_time` timestamp."""
    return parsing.valid_lines(read_table(spark, data_dir, "record_lines")).select(
        "file_name",
        "line_no",
        "account",
        epoch.to_nearest_timestamp(F.col("epoch_time")).alias("event_time"),
        "steps_count",
        "glucose_level",
    )


def quarantine_record_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write invalid lines to a quarantine table with their source location and rejection reason."""
    quarantine = Table(spark, f"{resolve_run_dir(spark, work_dir)}/quarantine")
    quarantine_lines(
        parsing.parse_lines(read_table(spark, data_dir, "record_lines")), quarantine
    )
    return quarantine.read()


def decode_step_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the step topic into a table, handling both single- and double-encoded JSON.

    Messages have no window field, so each is assigned the last window to end by its publish time.
    """
    window_end = epoch.floor_timestamp(F.col("publish_time"), STEP_WINDOWS.period)
    return (
        parsing.parse_step_messages(read_table(spark, data_dir, "step_messages"))
        .select(
            "message_id",
            "encoding",
            "account",
            "total_steps",
            window_end.alias("window_end"),
        )
        .distinct()
    )
