"""Helpers for reading Parquet with an explicit schema and writing evenly sized files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.sources.folders import Folder

DAY_COLUMN = "day"

# By default, Spark ignores new files that are over a week older than the latest file.
_UNLIMITED_FILE_AGE = "36500d"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, at_once: bool = False
) -> DataFrame:
    """Stream a single Parquet file, or all files arriving under a folder, recursively.

    Micro-batches are size-limited and read the oldest files first. Set `at_once` to read all
    pending files in one batch, for jobs that must first sort unordered input by arrival time.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if not at_once:
        reader = reader.option("maxBytesPerTrigger", settings.max_batch_bytes(spark))
    if Folder(spark, path).is_file():
        # The file source only accepts folders and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def prune_to_matching_days(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter `df` to the days in `reference_df`, using literals to enable partition pruning."""
    days = reference_df.agg(F.collect_set(DAY_COLUMN)).first()[0]
    return df.filter(F.col(DAY_COLUMN).isin(days))


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance `df` to produce similarly sized files within each output partition.

    Spark uses shuffle statistics to split large partitions to the advisory partition size and
    coalesce small ones. Rows aren't distributed by record key, so a hot key can't inflate a file.
    """
    return df.hint("rebalance", *partition_columns)
