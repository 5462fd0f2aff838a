"""Input feed for windowed streams, with a clock that drives their watermark.

Spark's watermark normally follows the maximum event time and silently drops late rows, so a single
device with its clock a year ahead would close every window. Rows are therefore first written to a
feed, which timestamps them with its own clock and then advances it. The watermark follows only
these timestamps, so lateness can be determined from the row itself and Spark never drops a row.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from threading import RLock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import stream_parquet

# How many seconds out of arrival order a row may be delivered without being considered late.
DEFAULT_OUT_OF_ORDER_SECONDS = 60

_MAX_EPOCH_SECONDS = 253_402_300_799
_WATERMARK_KEY = "spark.watermarkDelayMs"

# Derives the feed's clock time, in epoch seconds, from a batch. Returns None if undetermined.
ClockStrategy = Callable[[DataFrame], int | None]


class FeedEndedError(RuntimeError):
    """Raised when new rows are appended to a feed whose windows have all been closed."""


def arrival_time_clock(
    column: str, delay_seconds: int = DEFAULT_OUT_OF_ORDER_SECONDS
) -> ClockStrategy:
    """Return a strategy that tracks the latest broker arrival time minus `delay_seconds`."""
    return lambda df: df.agg(F.unix_seconds(F.max(column)) - delay_seconds).first()[0]


def event_time_clock(
    min_fraction: float = 0.25, min_accounts: int = 3
) -> ClockStrategy:
    """Return a strategy that tracks event time by account quorum, to tolerate device clock skew.

    It finds the latest 5-minute slot with at least `min_accounts` accounts and `min_fraction` of
    the batch's accounts, then takes the minimum of their latest event times in that slot.
    """

    def get_quorum_time(readings: DataFrame) -> int | None:
        n_accounts = readings.select("account").distinct().count()
        slot = epoch.floor_to(F.col("epoch_time"), epoch.SLOT).alias("slot")
        latest_df = readings.groupBy("account", slot).agg(
            F.max("epoch_time").alias("time")
        )
        slots = latest_df.groupBy("slot").agg(
            F.count("*").alias("n"), F.min("time").alias("time")
        )
        quorum_slots = slots.filter(
            F.col("n") >= max(min_accounts, min_fraction * n_accounts)
        )
        return quorum_slots.agg(F.floor(F.max("time"))).first()[0]

    return get_quorum_time


class Feed:
    """A log of batches in ingestion order, with each row tagged with the `clock` at ingestion.

    Rows with a non-null `late_reason` are also written to the side table `late`. Each clock advance
    is written as a single-row tick file alongside the batches, so a stream reads it after all
    preceding rows, regardless of micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        pace: ClockStrategy,
        late_reason: Column,
    ):
        self.path = str(path)
        self._schema = f"clock timestamp, {schema}"
        self._pace, self._late_reason = pace, late_reason
        self._open = Folder(spark, f"{path}/open")
        self._done = Folder(spark, f"{path}/done")
        self._open_rows = BatchLog(spark, f"{path}/open/rows", self._schema)
        self._done_rows = BatchLog(spark, f"{path}/done/rows", self._schema)
        self.late = BatchLog(spark, f"{path}/late", f"reason string, {self._schema}")
        self._moving = RLock()

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch exactly once, copy its late rows to `late`, and advance the clock."""
        with self._moving:
            now = self._now()
            if self._done_rows.has(batch_id) or (
                now == _MAX_EPOCH_SECONDS and df.isEmpty()
            ):
                return
            if not self._open_rows.has(batch_id):
                if now == _MAX_EPOCH_SECONDS:
                    raise FeedEndedError(
                        f"{self.path} was drained, and can't take new input"
                    )
                timestamped_df = df.withColumn("clock", F.timestamp_seconds(F.lit(now)))
                self._open_rows.append(timestamped_df, batch_id)
            ingested_df = self._open_rows.read(batch_id)
            flagged_df = ingested_df.withColumn("reason", self._late_reason)
            self.late.append(flagged_df.filter(F.col("reason").isNotNull()), batch_id)
            self.advance(self._pace(ingested_df) or 0)

    def advance(self, epoch_seconds: int) -> None:
        """Advance the clock without adding rows, so that windows close while the feed is idle."""
        with self._moving:
            if epoch_seconds > self._now():
                tick_time = datetime.fromtimestamp(epoch_seconds, UTC)
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    pa.table({"clock": [tick_time], "is_tick": [True]}), buffer
                )
                with (self._open / f"clock/{epoch_seconds:012d}").staged() as staging:
                    staging.write_bytes("tick.parquet", buffer.getvalue().to_pybytes())

    def close(self) -> None:
        """End the feed so that all open windows close. Appending new rows then raises an error."""
        self.advance(_MAX_EPOCH_SECONDS)

    def read(self) -> DataFrame:
        """Read all ingested rows, including archived batches."""
        return self._done_rows.read().unionByName(self._open_rows.read())

    def stream(self, *columns: str) -> DataFrame:
        """Stream `columns` and the watermarked `clock` in size-limited micro-batches."""
        schema = f"{self._schema}, is_tick boolean"
        stream_df = stream_parquet(self._open.spark, self._open.create().path, schema)
        # Drop ticks by giving them a null array to explode. A filter would be pushed down and
        # remove them before they advance the watermark.
        payload = F.when(F.col("is_tick").isNull(), F.array(F.struct(*columns)))
        return stream_df.withWatermark("clock", "0 seconds").select(
            "clock", F.inline(payload)
        )

    def n_open_folders(self) -> int:
        """Return the number of folders a stream lists each time it polls for input."""
        return sum(
            len((self._open / subfolder).names()) for subfolder in ("rows", "clock")
        )

    def has_retired_rows(self) -> bool:
        return bool(self._done_rows.batches())

    def retire(self) -> None:
        """Archive all batches so streams stop listing them. All streams must have caught up."""
        batches = [f"rows/{name}" for name in (self._open / "rows").names()]
        old_ticks = [f"clock/{name}" for name in (self._open / "clock").names()[:-1]]
        for name in batches + old_ticks:
            (self._open / name).rename(self._done / name)

    def _now(self) -> int:
        return int(max((self._open / "clock").names(), default=0))


def with_expiry_time(df: DataFrame, name: str, expiry_time: Column) -> DataFrame:
    """Add `expiry_time` to a feed stream, replacing `clock` as the column used for state eviction.

    The watermark still advances with the clock. An aggregation grouped by the new column emits a
    group and evicts its state when the watermark reaches its expiry time.
    """
    metadata = df.schema["clock"].metadata
    if _WATERMARK_KEY not in metadata:
        raise RuntimeError(
            "the clock isn't marked as watermarked, so no window would ever close"
        )
    return (
        df.withColumn(name, expiry_time)
        .withMetadata(name, metadata)
        .withMetadata("clock", {})
    )
