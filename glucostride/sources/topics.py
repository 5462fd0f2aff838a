"""Message topics backed by Kafka, or by a folder of Parquet files that emulates a broker."""

import uuid
from abc import ABC, abstractmethod
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.operators.groups import running_sums
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import stream_parquet

_KAFKA_OFFSET_BITS = 48
_WINDOW_END_HEADER = "window_end_micros"


class Topic(ABC):
    """Exposes messages as rows of `message_id`, `publish_time`, `payload`, `key` and `window_end`.

    `key` and `window_end` are nullable metadata sent alongside the payload. A redelivery produces
    a duplicate row, while identical messages published separately have different IDs.
    """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream the topic, starting from the earliest message."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish each row's `payload` as a UTF-8 message timestamped with its `publish_time`.

        `batch_id` is an idempotency key: topics that support it ignore retries of the same batch.
        """


class FolderTopic(Topic):
    """A folder-backed topic that publishes each batch ID exactly once.

    `at_once` disables the micro-batch size limit.
    """

    def __init__(self, spark: SparkSession, path: str, at_once: bool = False):
        self._at_once = at_once
        self._folder = Folder(spark, path)
        self._log = BatchLog(spark, path, schemas.TOPIC_MESSAGES)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self) -> DataFrame:
        folder = self._folder.create()
        return stream_parquet(
            folder.spark, folder.path, schemas.TOPIC_MESSAGES, self._at_once
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages, deriving `message_id` from the batch ID and row position if absent."""
        batch_id = batch_id or uuid.uuid4().hex
        if "message_id" not in messages.columns:
            message_id = F.xxhash64(F.lit(batch_id), F.monotonically_increasing_id())
            messages = messages.withColumn("message_id", message_id)
        self._log.append(messages, batch_id)


class PartitionedTopic(Topic):
    """A folder-backed topic of Kafka-style records that publishes each batch ID exactly once.

    Messages are partitioned by key. Within a partition, each batch is ordered by `window_end`.
    """

    def __init__(self, spark: SparkSession, path: str, n_partitions: int):
        self._n_partitions = n_partitions
        self._log = BatchLog(spark, path, schemas.BROKER_RECORDS)

    def read(self) -> DataFrame:
        return from_kafka_records(self._log.read())

    def stream(self) -> DataFrame:
        return from_kafka_records(self._log.stream())

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages, assigning offsets in sorted blocks since topic partitions are large."""
        partition_counts = dict(self._log.read().groupBy("partition").count().collect())
        next_offsets = F.lit(
            [partition_counts.get(n, 0) for n in range(self._n_partitions)]
        )
        sort_key = F.struct(
            _column_or_null(messages, "window_end"), F.monotonically_increasing_id()
        )
        partition = F.pmod(
            F.hash(_column_or_null(messages, "key")), F.lit(self._n_partitions)
        )
        records = messages.select(
            *_record_columns(messages),
            partition.alias("partition"),
            sort_key.alias("order"),
            F.lit(1).alias("one"),
        )
        broker_columns = {
            "offset": next_offsets[F.col("partition")] + F.col("one_so_far") - 1,
            "timestamp": F.current_timestamp(),
        }
        numbered_df = running_sums(records, ["partition"], "order", ["one"])
        self._log.append(
            numbered_df.withColumns(broker_columns), batch_id or uuid.uuid4().hex
        )


class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, servers: str, name: str, **options: str):
        self._spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def stream(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self.name, **self.options).save()

    def _load(self, reader) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return from_kafka_records(
            reader.format("kafka").options(**defaults | self.options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, encoding the partition and offset as `message_id`."""
    partition = F.shiftleft(F.col("partition").cast("bigint"), _KAFKA_OFFSET_BITS)
    header = F.get(
        F.filter("headers", lambda header: header["key"] == _WINDOW_END_HEADER), 0
    )
    return records.select(
        (partition + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
        F.col("key").cast("string"),
        F.timestamp_micros(header["value"].cast("string").try_cast("bigint")).alias(
            "window_end"
        ),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, leaving Kafka to assign timestamps.

    Windowed messages are sent in order by one task per key. Each key has only a few per hour.
    """
    if {"key", "window_end"} <= set(messages.columns):
        messages = messages.repartition("key").sortWithinPartitions("window_end")
    return messages.select(*_record_columns(messages))


def partition_and_offset(message_id: Column) -> tuple[Column, Column]:
    """Decode a `message_id` from `from_kafka_records` into its partition and offset."""
    partition = F.shiftright(message_id, _KAFKA_OFFSET_BITS).cast("int")
    return partition, message_id.bitwiseAND(2**_KAFKA_OFFSET_BITS - 1)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port/name?option=value`, else a `FolderTopic`."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.strip("/"), **dict(parse_qsl(parts.query))
    )


def _record_columns(messages: DataFrame) -> list[Column]:
    micros = (
        F.unix_micros(_column_or_null(messages, "window_end"))
        .cast("string")
        .cast("binary")
    )
    header = F.struct(F.lit(_WINDOW_END_HEADER).alias("key"), micros.alias("value"))
    return [
        _column_or_null(messages, "key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.when(micros.isNotNull(), F.array(header)).alias("headers"),
    ]


def _column_or_null(messages: DataFrame, name: str) -> Column:
    return F.col(name) if name in messages.columns else F.lit(None)
