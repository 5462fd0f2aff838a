"""An append-only Parquet table with exactly-once batch writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glucostride import settings
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import DAY_COLUMN, rebalance_for_write

_BATCH_PREFIX = "batch="


def force_evaluation(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write. A stream only commits state for an evaluated batch."""
    df.write.format("noop").mode("append").save()


class BatchLog:
    """A standard Parquet table, partitioned as `<path>/batch=<id>/`, that any reader can open.

    Appends are atomic and idempotent: appending an existing batch ID leaves the table unchanged.
    This gives exactly-once writes when `foreachBatch` retries a batch after a failure. If the
    schema ends in a `day` column, each batch is also partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._day_columns = [name for name in self._schema.names if name == DAY_COLUMN]

    def batches(self) -> list[str]:
        """Return all batch IDs in sorted order."""
        return [name.removeprefix(_BATCH_PREFIX) for name in self._folder.names()]

    def has(self, batch_id: str) -> bool:
        return self._batch_folder(batch_id).exists()

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` using the declared schema, filling missing columns with nulls."""
        if self.has(batch_id):
            force_evaluation(df)
            return
        schema_columns = [
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._schema
        ]
        df = df.select(*schema_columns)
        if self._day_columns:
            df = rebalance_for_write(df, *self._day_columns)
        with self._batch_folder(batch_id).staged() as staging:
            df.write.partitionBy(*self._day_columns).parquet(staging.path)

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        folder = (
            self._folder.create() if batch_id is None else self._batch_folder(batch_id)
        )
        return self._load(self._spark.read, folder)

    def stream(self) -> DataFrame:
        """Stream the table in size-limited micro-batches, oldest rows first."""
        max_bytes = settings.max_batch_bytes(self._spark)
        reader = self._spark.readStream.option("maxBytesPerTrigger", max_bytes)
        return self._load(reader, self._folder.create())

    def _load(self, reader, folder: Folder) -> DataFrame:
        # A stream that starts on an empty folder can't discover the partition columns.
        read_schema = StructType(
            [field for field in self._schema if field.name != DAY_COLUMN]
        )
        read_schema.add("batch", "string")
        for name in self._day_columns:
            read_schema.add(self._schema[name])
        return (
            reader.schema(read_schema).parquet(folder.path).select(*self._schema.names)
        )

    def _batch_folder(self, batch_id: str) -> Folder:
        return self._folder / f"{_BATCH_PREFIX}{batch_id}"
