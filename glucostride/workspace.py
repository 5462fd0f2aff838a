"""Shared working storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glucostride-"))
    return sc.getCheckpointDir()


def resolve_run_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, to avoid recomputation on reuse.

    This truncates the lineage in a way that survives executor loss.
    """
    spark = rows.sparkSession
    path = resolve_run_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    was_cached = rows.is_cached
    if not was_cached:
        rows.persist()
    try:
        yield rows
    finally:
        if not was_cached:
            rows.unpersist()
