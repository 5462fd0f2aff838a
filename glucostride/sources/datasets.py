"""Input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from glucostride import schemas
from glucostride.sources.object_stores import TableStore
from glucostride.sources.parquet import read_parquet, stream_parquet
from glucostride.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "readings": schemas.READINGS,
    "record_lines": schemas.RECORD_LINES,
    "bucket_objects": schemas.BUCKET_OBJECTS,
    "announcements": schemas.MESSAGES,
    "step_messages": schemas.MESSAGES,
    "recommendation_messages": schemas.MESSAGES,
    "stored_recommendations": schemas.STORED_RECOMMENDATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Read a table as a stream. See `stream_parquet` for `at_once`."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], at_once
    )


def object_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Return an object store backed by the `bucket_objects` table."""
    return TableStore(spark, table_path(data_dir, "bucket_objects"))


def announcement_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the recorded input topic. Its files are unordered, so consumers sort it into spans."""
    return FolderTopic(spark, table_path(data_dir, "announcements"), at_once=True)
