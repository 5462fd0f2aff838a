"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glucostride.session import temporary_defaults
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder

logger = logging.getLogger(__name__)

# State grows with the number of accounts, so keep it on disk and checkpoint only the changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A plain rename is atomic on a mounted file system, and Spark's default checkpoint file manager
# spawns several processes for every file it renames.
MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming query.

    `interval` is in seconds. If it is None, the query processes all available data and stops.
    """

    checkpoint: str
    interval: float | None = None

    @classmethod
    def within(cls, work_dir: str, interval: float | None = None) -> "Run":
        """Create a run for a single-stream job, with its checkpoint under `work_dir`."""
        return cls(f"{work_dir}/checkpoint", interval)

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch` with a unique ID that is stable across retries."""
        spark = stream.sparkSession
        checkpoint_dir = Folder(spark, self.checkpoint)
        producer_id = _producer_id(checkpoint_dir)
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(
                lambda df, batch_number: write_batch(
                    df, f"{producer_id}-{batch_number:010d}"
                )
            )
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval} seconds")
        is_mounted = checkpoint_dir.qualified().startswith("file:")
        with temporary_defaults(
            spark, STATE_DEFAULTS | (MOUNTED_DEFAULTS if is_mounted else {})
        ):
            return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        stop_all(*queries)


def stop_all(*queries: StreamingQuery) -> None:
    """Stop the queries, logging a warning for each whose watermark dropped rows in recent batches."""
    for query in queries:
        query.stop()
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if n_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
            logger.warning(
                "query %s dropped %d groups of closed windows", query.id, n_dropped
            )


def append_available_now(stream: DataFrame, work_dir: str) -> DataFrame:
    """Append the stream's available data to `<work_dir>/output` and return that table's contents."""
    output = BatchLog(
        stream.sparkSession, f"{work_dir}/output", stream.schema.toNullable().toDDL()
    )
    await_all(Run.within(work_dir).start(stream, output.append))
    return output.read()


def _producer_id(checkpoint_dir: Folder) -> str:
    """Get or create an ID for this checkpoint, since batch numbers restart at 0 with a new one."""
    producer_dir = checkpoint_dir / "producer"
    if not producer_dir.names():
        (producer_dir / uuid.uuid4().hex[:12]).create()
    return producer_dir.names()[0]
