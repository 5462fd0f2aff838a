"""Replace expired raw readings with 5-minute aggregates."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.operators.readings import aggregate_slots
from glucostride.sources.table import Table

_KEY = ["account", "window_end", "day"]
_SUM_COLUMNS = ("n_readings", "total_steps", "n_levels", "level_sum")


def expire_readings(
    archive: Table, aggregates: Table, now: datetime, retention: int
) -> None:
    """Roll up readings received before `now` that are more than `retention` seconds old.

    Readings are merged into `aggregates`, then deleted from `archive`. Both tables are partitioned
    by day and record the batch ID, so a run that fails between the two writes is detected and
    completed by the next run. Only partitions with expired readings are rewritten.
    """
    last_batch_id = aggregates.last_batch()
    if last_batch_id and last_batch_id != archive.last_batch():
        _remove_expired(archive, last_batch_id)
    batch_id = f"{now.isoformat()} {retention} {uuid.uuid4().hex}"
    aggregates.upsert(
        aggregate_windows(archive.read().filter(_is_expired(batch_id))),
        _KEY,
        batch_id,
        _merge_sums,
    )
    _remove_expired(archive, batch_id)


def aggregate_windows(readings: DataFrame) -> DataFrame:
    """Compute the sums and counts for step totals and mean glucose per account and 5-minute window."""
    return aggregate_slots(readings).select(
        "account",
        F.timestamp_seconds(F.col("slot") + epoch.SLOT).alias("window_end"),
        "n_readings",
        F.zeroifnull("steps").alias("total_steps"),
        "n_levels",
        "level_sum",
        epoch.utc_day(F.col("slot")).alias("day"),
    )


def _is_expired(batch_id: str) -> Column:
    run_timestamp, retention, _ = batch_id.split()
    now = datetime.fromisoformat(run_timestamp)
    is_old = F.col("epoch_time") < now.timestamp() - int(retention)
    partition_filter = F.col("day") <= epoch.utc_day(
        F.lit(now.timestamp() - int(retention))
    )
    return (
        partition_filter & is_old & (F.col("received_at") < F.lit(now)).eqNullSafe(True)
    )


def _remove_expired(archive: Table, batch_id: str) -> None:
    is_expired = _is_expired(batch_id)
    archive.rewrite(
        archive.read().filter(is_expired), lambda df: df.filter(~is_expired), batch_id
    )


def _merge_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*_KEY).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
