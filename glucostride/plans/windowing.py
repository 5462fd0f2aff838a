"""Aggregate steps and glucose from the reading archive by account and event-time window."""

from pyspark.sql import DataFrame, SparkSession

from glucostride.functions.payloads import build_step_payload
from glucostride.operators import windows
from glucostride.operators.groups import estimate_task_count
from glucostride.operators.windows import STEP_WINDOWS, SUMMARY_WINDOWS, Windows
from glucostride.plans.inputs import usable_readings


def steps_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's step total and reading count per 5-minute window."""
    return windows.step_totals(
        usable_readings(spark, data_dir), SUMMARY_WINDOWS.steps_length
    )


def steps_10m(
    spark: SparkSession, data_dir: str, double_encode: bool = False
) -> DataFrame:
    """Return each account's step total per 10-minute window, with its message payload."""
    totals = windows.step_totals(
        usable_readings(spark, data_dir), STEP_WINDOWS.steps_length
    )
    return totals.drop("n_readings").withColumn(
        "payload", build_step_payload(double_encode)
    )


def glucose_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's mean glucose over a 15-minute window sliding every 5 minutes."""
    return windows.sliding_glucose(
        usable_readings(spark, data_dir),
        SUMMARY_WINDOWS.glucose_length,
        SUMMARY_WINDOWS.period,
    )


def glucose_rewindowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 15-minute glucose mean to the 5-minute window with the same end time."""
    return windows.rewindow(glucose_15m(spark, data_dir), SUMMARY_WINDOWS.period)


def align_steps_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align 5-minute steps with 15-minute glucose. A missing measure is null rather than zero."""
    return windows.align_measures(usable_readings(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: steps per 5-minute window and trailing 15-minute mean glucose."""
    return windows.build_summaries(usable_readings(spark, data_dir)).drop("n_readings")


def account_summary_two_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account summary by cogrouping separately windowed steps and glucose."""
    period = SUMMARY_WINDOWS.period
    glucose_length = SUMMARY_WINDOWS.glucose_length
    readings = usable_readings(spark, data_dir)
    glucose = windows.sliding_glucose(
        readings, glucose_length, period, keep_unmeasured=True
    )
    n_tasks = estimate_task_count(spark, readings.count())
    return windows.cogroup(steps_5m(spark, data_dir), glucose, period, n_tasks)


def account_summary_custom_windows(
    spark: SparkSession,
    data_dir: str,
    period: int = 300,
    steps_length: int = 600,
    glucose_length: int = 3_600,
) -> DataFrame:
    """Build the account summary with a custom period and window lengths, in seconds."""
    window_config = Windows(period, steps_length, glucose_length)
    return windows.build_summaries(
        usable_readings(spark, data_dir), window_config
    ).drop("window_start")
