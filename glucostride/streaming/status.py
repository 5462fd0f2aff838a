"""Track each account's latest glucose level and last-seen time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucostride.functions import epoch
from glucostride.sources.table import Table
from glucostride.streaming.runtime import Run
from glucostride.workspace import materialize

SILENCE_THRESHOLD = timedelta(minutes=15)


def start_account_status(readings: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Upsert the status of every account with new readings in a batch.

    The state is one small row per account. The latest level is chosen by device time, so a late
    reading never overwrites a newer one. Future-dated readings are filtered out.
    """
    glucose_reading = F.when(
        F.col("glucose_level").isNotNull(),
        F.struct("epoch_time", "received_at", "glucose_level"),
    )
    status = (
        readings.filter(
            ~epoch.is_future_dated(F.col("epoch_time"), F.col("received_at"))
        )
        .groupBy("account")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("received_at").alias("last_received_at"),
            F.max(glucose_reading)["glucose_level"].alias("last_level"),
            F.max(glucose_reading)["epoch_time"].alias("last_level_time"),
        )
    )

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        # The upsert reads its input several times, and Spark can't cache this kind of batch.
        table.upsert(materialize(updates), ["account"], batch_id)

    return run.start(status, upsert_batch, "update")


def read_account_status(
    table: Table, now: datetime, silence_threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Read the status table, flagging accounts inactive for over `silence_threshold` as of `now`."""
    return table.read().withColumn(
        "silent", F.col("last_received_at") < F.lit(now - silence_threshold)
    )
