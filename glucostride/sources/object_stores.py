"""Object stores for the gzip files uploaded by devices."""

import errno
from abc import ABC, abstractmethod
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from itertools import accumulate, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from glucostride import schemas
from glucostride.operators.joins import look_up, repartition_evenly, union_all
from glucostride.operators.unpacking import read_files
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import read_parquet, stream_parquet
from glucostride.workspace import materialize

OBJECT_KEY = ["bucket_name", "object_name"]

# Files are tiny, so sequential fetches would be dominated by I/O latency.
_MAX_CONCURRENT_FETCHES = 16
_MAX_IN_FLIGHT_BYTES = 32 * 1024 * 1024
# Object stores reject longer names as invalid requests instead of returning "not found".
_MAX_OBJECT_NAME_BYTES = 1024

_ENTRY_SCHEMA = pa.schema(
    [
        ("object_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("updated_at", pa.timestamp("us", "UTC")),
        ("is_folder", pa.bool_()),
    ]
)


class ObjectStore(ABC):
    """Exposes objects as rows of `bucket_name`, `object_name`, `size_bytes` and `updated_at`."""

    @abstractmethod
    def listing(self, bucket: str, folder: str) -> DataFrame:
        """Recursively list the objects under a folder. Content is only read by `with_content`."""

    @abstractmethod
    def with_content(self, listing_df: DataFrame) -> DataFrame:
        """Return listing rows with their `gz_bytes`. The input must keep all listing columns."""

    @abstractmethod
    def watch(self, bucket: str, folder: str) -> DataFrame:
        """Return a stream that emits a micro-batch whenever a folder may contain new objects."""

    @abstractmethod
    def appeared(self, batch_df: DataFrame, state_dir: str, batch_id: str) -> DataFrame:
        """List the new objects in a micro-batch from `watch`, including when it is retried."""

    @abstractmethod
    def fetch(self, requests: DataFrame, content: bool = True) -> DataFrame:
        """Add each requested object's `size_bytes`, and its `gz_bytes` if `content` is true.

        The size is null for missing objects. `requests` should be cached or cheap to recompute.
        """

    def read_lines(self, requests: DataFrame) -> DataFrame:
        """Apply `read_files` to each object, setting `reason` to 'missing_object' if not found."""
        reason = F.when(F.col("size_bytes").isNull(), "missing_object").otherwise(
            F.col("reason")
        )
        return (
            read_files(self.fetch(requests))
            .withColumn("reason", reason)
            .drop("size_bytes")
        )


class TableStore(ObjectStore):
    """A Parquet-backed store with one object per row, suited to billions of tiny files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def objects(self) -> DataFrame:
        """Read the objects in all buckets."""
        return read_parquet(self._spark, self._path, schemas.BUCKET_OBJECTS)

    def listing(self, bucket: str, folder: str) -> DataFrame:
        return self._below(self.objects(), bucket, folder)

    def with_content(self, listing_df: DataFrame) -> DataFrame:
        return listing_df

    def watch(self, bucket: str, folder: str) -> DataFrame:
        object_stream = stream_parquet(self._spark, self._path, schemas.BUCKET_OBJECTS)
        return self._below(object_stream, bucket, folder)

    def appeared(self, batch_df: DataFrame, state_dir: str, batch_id: str) -> DataFrame:
        return batch_df

    def fetch(self, requests: DataFrame, content: bool = True) -> DataFrame:
        value_columns = ["size_bytes", "gz_bytes"] if content else ["size_bytes"]
        return look_up(
            requests, self.objects().select(*OBJECT_KEY, *value_columns), OBJECT_KEY
        )

    @staticmethod
    def _below(objects: DataFrame, bucket: str, folder: str) -> DataFrame:
        in_folder = F.col("object_name").startswith(f"{folder}/")
        return objects.where((F.col("bucket_name") == bucket) & in_folder)


class FileStore(ObjectStore):
    """A store of files at `<root><bucket>/<object>`, with a root like `/mnt/buckets/` or `s3a://`.

    Files are listed and read on the executors, regardless of name or size. Announced files are
    opened by name, so fetching never lists the bucket.

    Each folder is listed by a single task. For large folders, set `inventory` to the path of a
    Parquet table with one row per object. It is read in parallel instead of listing folders.
    """

    def __init__(self, spark: SparkSession, root: str, inventory: str | None = None):
        self._spark = spark
        self._inventory = TableStore(spark, inventory) if inventory else None
        self._root = (
            root if root.endswith("://") else f"{Folder(spark, root).qualified()}/"
        )

    def listing(self, bucket: str, folder: str) -> DataFrame:
        """Read the inventory if set, or list each folder level in parallel and materialize it."""
        if self._inventory:
            objects = self._inventory.listing(bucket, folder).drop("gz_bytes")
            return objects.where(~F.col("object_name").endswith("/"))
        folders = self._spark.range(1).select(F.lit(folder).alias("object_name"))
        list_folders = partial(_list_folders, self._root, bucket)
        levels = []
        while not folders.isEmpty():
            entries = repartition_evenly(folders).mapInArrow(
                list_folders, from_arrow_schema(_ENTRY_SCHEMA)
            )
            levels.append(materialize(entries))
            folders = levels[-1].where("is_folder").select("object_name")
        files = union_all(levels).where(~F.col("is_folder")).drop("is_folder")
        return files.select(F.lit(bucket).alias("bucket_name"), "*")

    def with_content(self, listing_df: DataFrame) -> DataFrame:
        return self.fetch(listing_df.drop("size_bytes"))

    def watch(self, bucket: str, folder: str) -> DataFrame:
        """Emit one folder poll per trigger. Spark's built-in file source would skip some files."""
        polls = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return polls.select(
            F.lit(bucket).alias("bucket_name"), F.lit(folder).alias("folder")
        )

    def appeared(self, batch_df: DataFrame, state_dir: str, batch_id: str) -> DataFrame:
        """List unseen files. A file first seen empty is listed again once it has content."""
        schema = "bucket_name string, object_name string, is_empty boolean"
        seen_log = BatchLog(self._spark, state_dir, schema)
        if not seen_log.has(batch_id):
            listing_df = self.listing(*batch_df.first()).withColumn(
                "is_empty", F.col("size_bytes") == 0
            )
            new_objects = listing_df.join(
                seen_log.read(), [*OBJECT_KEY, "is_empty"], "left_anti"
            )
            if new_objects.isEmpty():
                return new_objects.limit(0)
            seen_log.append(new_objects, batch_id)
        return seen_log.read(batch_id)

    def fetch(self, requests: DataFrame, content: bool = True) -> DataFrame:
        content_schema = StructType.fromDDL("size_bytes bigint, gz_bytes binary")
        schema = StructType(requests.schema.fields + content_schema.fields)
        fetched_df = repartition_evenly(requests).mapInArrow(
            partial(_fetch_files, self._root, content), schema
        )
        return fetched_df if content else fetched_df.drop("gz_bytes")


def _open_bucket(root: str, bucket: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        root.replace("s3a://", "s3://") + quote(bucket, safe="")
    )


def _list_folders(
    root: str, bucket: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, bucket_path = _open_bucket(root, bucket)
    for batch in batches:
        for folder in batch["object_name"].to_pylist():
            selector = fs.FileSelector(f"{bucket_path}/{folder}", allow_not_found=True)
            entries = [
                (f"{folder}/{info.base_name}", info.size, info.mtime, not info.is_file)
                for info in filesystem.get_file_info(selector)
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )


def _fetch_files(
    root: str, content: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each requested file's size and content, fetching in chunks to bound memory usage."""
    open_bucket = cache(partial(_open_bucket, root))

    def get_size(bucket: str, name: str) -> int | None:
        return (
            file_size(*open_bucket(bucket), name)
            if _is_safe_path(bucket, name)
            else None
        )

    def read_content(bucket: str, name: str, size: int | None) -> bytes | None:
        if size is None or not content:
            return None
        filesystem, bucket_path = open_bucket(bucket)
        with filesystem.open_input_stream(
            f"{bucket_path}/{name}", compression=None
        ) as stream:
            return stream.read()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FETCHES) as pool:
        for batch in batches:
            sizes = list(
                pool.map(get_size, *(batch[name].to_pylist() for name in OBJECT_KEY))
            )
            batch = batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
            chunk_ids = [
                offset // _MAX_IN_FLIGHT_BYTES
                for offset in accumulate(s or 0 for s in sizes)
            ]
            for _, row_indices in groupby(range(len(batch)), chunk_ids.__getitem__):
                chunk = batch.take(list(row_indices))
                read_args = (
                    chunk[name].to_pylist() for name in (*OBJECT_KEY, "size_bytes")
                )
                contents = pa.array(
                    list(pool.map(read_content, *read_args)), pa.binary()
                )
                yield chunk.append_column("gz_bytes", contents)


def file_size(filesystem: fs.FileSystem, bucket_path: str, name: str) -> int | None:
    """Return a file's size, or None if it is missing or the name exceeds the file system limit."""
    if filesystem.type_name != "local" and len(name.encode()) > _MAX_OBJECT_NAME_BYTES:
        return None
    try:
        return filesystem.get_file_info(f"{bucket_path}/{name}").size
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None


def _is_safe_path(bucket: str, name: str) -> bool:
    """Guard against path traversal (`..`) out of the bucket, since names come from messages."""
    segments = [bucket, *name.split("/")]
    return "/" not in bucket and all(
        s not in ("", ".", "..") and "\0" not in s for s in segments
    )


def open_store(
    spark: SparkSession, location: str, inventory: str | None = None
) -> ObjectStore:
    """Return a `TableStore` if `location` ends in `.parquet`, else a `FileStore` rooted there."""
    is_table = location.rstrip("/").endswith(".parquet")
    if is_table and inventory:
        raise ValueError("a table of objects is its own inventory")
    return (
        TableStore(spark, location)
        if is_table
        else FileStore(spark, location, inventory)
    )
