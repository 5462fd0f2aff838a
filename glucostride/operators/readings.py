"""Clean readings and aggregate them to one row per account and time slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import finite_or_null, in_sensor_range, round_mean


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep readings with an account and a plausible timestamp, and set non-finite levels to null.

    All downstream windowing and analytics assume this filter has been applied.
    """
    return readings.filter(_is_usable()).withColumn(
        "glucose_level", finite_or_null(F.col("glucose_level"))
    )


def filter_unusable(readings: DataFrame) -> DataFrame:
    """Return the readings that `filter_usable` drops, with a rejection `reason`."""
    reason = F.when(F.col("account").isNull(), "bad_account").otherwise("bad_time")
    return readings.filter(~_is_usable().eqNullSafe(True)).withColumn("reason", reason)


def nullify_error_codes(readings: DataFrame) -> DataFrame:
    """Set glucose levels outside the sensor range to null."""
    level = F.col("glucose_level")
    return readings.withColumn("glucose_level", F.when(in_sensor_range(level), level))


def with_day(readings: DataFrame) -> DataFrame:
    """Add `day`, the UTC date of `epoch_time`."""
    return readings.withColumn("day", epoch.utc_day(F.col("epoch_time")))


def aggregate_slots(readings: DataFrame, slot_seconds: int = epoch.SLOT) -> DataFrame:
    """Aggregate readings by account and `slot`, the start of a tumbling window in epoch seconds.

    This mitigates skew from hot accounts: tasks partially aggregate before the shuffle, and the
    result has at most 288 five-minute rows per account per day regardless of input volume.
    Operations that sort an account's rows by time therefore always use slots, not raw readings.
    `steps` and the mean `level` are null if the slot has no values for that measure.
    """
    slot = epoch.floor_to(F.col("epoch_time"), slot_seconds).alias("slot")
    return readings.groupBy("account", slot).agg(
        F.sum("steps_count").alias("steps"),
        F.avg("glucose_level").alias("level"),
        F.sum("glucose_level").alias("level_sum"),
        F.count("glucose_level").alias("n_levels"),
        F.count("*").alias("n_readings"),
    )


def glucose_slots(readings: DataFrame, settle: bool = False) -> DataFrame:
    """Return slots with a non-null mean `level`. `settle` rounds it for threshold comparisons."""
    level = round_mean(F.col("level")) if settle else F.col("level")
    slots = aggregate_slots(readings.filter(F.col("glucose_level").isNotNull()))
    return slots.select("account", "slot", level.alias("level"))


def _is_usable() -> Column:
    return F.col("account").isNotNull() & epoch.is_plausible(F.col("epoch_time"))
