"""Size thresholds for choosing between a cheap query plan and one that scales to any input.

Values are read from the Spark session config. They never affect results.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.glucostride.maxBroadcastBytes"
GROUP_ROWS = "spark.glucostride.maxGroupRows"
TASK_ROWS = "spark.glucostride.maxTaskRows"
BATCH_BYTES = "spark.glucostride.maxBatchBytes"
BATCH_FILES = "spark.glucostride.maxBatchFiles"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a DataFrame that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that holds most of its rows in memory."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes a stream processes per batch."""
    return int(spark.conf.get(BATCH_BYTES, str(256 * 1024**3)))


def max_batch_files(spark: SparkSession) -> int:
    """Return the maximum number of announced files a stream fetches and decompresses per batch."""
    return int(spark.conf.get(BATCH_FILES, "5000000"))
