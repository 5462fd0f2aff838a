"""Shared rules for step counts, glucose levels and model responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Glucose thresholds in mg/dL.
VERY_LOW = 54
LOW = 70
ADVICE_HIGH = 140
HIGH = 180
VERY_HIGH = 250
SENSOR_MIN = 20
SENSOR_MAX = 600

WHITE_SPACE = " \t\r\n"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def in_sensor_range(level: Column) -> Column:
    """Return whether a level is in the sensor's range. Others, like 0 and 999, are error codes."""
    return level.between(SENSOR_MIN, SENSOR_MAX)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def round_mean(mean: Column) -> Column:
    """Round a mean to 6 decimals so that summation order can't affect threshold comparisons."""
    return F.round(mean, 6)


def round_level(mean: Column) -> Column:
    """Floor a mean glucose level to whole mg/dL after applying `round_mean`."""
    return F.floor(round_mean(mean))


def advice_band(level: Column) -> Column:
    """Classify a glucose level for recommendations: 'low', 'in_range' or 'high'."""
    return (
        F.when(level < LOW, "low")
        .when(level > ADVICE_HIGH, "high")
        .otherwise("in_range")
    )


def reported_band(level: Column) -> Column:
    """Return the advice band of a published mean, or 'none' for 0, the missing-level sentinel."""
    return F.when(level == 0, "none").otherwise(advice_band(level))


def alert_band(level: Column) -> Column:
    """Classify a level for alerts and episodes: 'low', 'normal', 'high', or null if missing."""
    return (
        F.when(level < LOW, "low")
        .when(level <= HIGH, "normal")
        .when(level > HIGH, "high")
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")
