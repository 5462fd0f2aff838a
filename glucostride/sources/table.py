"""A plain Parquet table that is updated by rewriting only the affected partitions.

Spark's overwrite mode can't write a table that the same job reads, and deletes old data before the
new data is committed. New partitions are therefore staged beside the table and renamed into place.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glucostride.functions import epoch
from glucostride.operators.joins import join_to
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import DAY_COLUMN, rebalance_for_write
from glucostride.workspace import cached

Transform = Callable[[DataFrame], DataFrame]

# Stores the latest batch ID and the schema, which can't be inferred from an empty table.
_METADATA_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_hour(epoch_seconds: Column) -> dict[str, Column]:
    """Return an hourly sub-partition spec, for updates that are clustered in time."""
    return {"hour": F.floor(epoch.second_of_day(epoch_seconds) / epoch.HOUR)}


def partition_by_hash(column: str, n_buckets: int = 16) -> dict[str, Column]:
    """Return a sub-partition spec that hashes `column` into buckets, for rows at daily grain."""
    return {"bucket": F.pmod(F.xxhash64(column), F.lit(n_buckets))}


class Table:
    """A table whose folder contains only the current rows, readable by any Parquet reader.

    With `by_day`, rows must have a `day` column and are partitioned by it, then by the `within_day`
    expressions. Every upsert key must determine the row's partition.

    A failure during a write leaves the table unchanged. After a failure during the renames, the
    commit is completed on next access. Replaced files are moved to `replaced` and never deleted.
    Only one job at a time may access a table through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_day: bool = False,
        within_day: Mapping[str, Column] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._within_day = dict(within_day or {})
        self._layout = [*([DAY_COLUMN] if by_day else []), *self._within_day]
        writes_folder = self._folder.parent / f"_{self._folder.name}.writes"
        self._pending = writes_folder / "pending"
        self.replaced = writes_folder / "replaced"

    def exists(self) -> bool:
        return self._pending.exists() or (self._folder / _METADATA_FILE).exists()

    def last_batch(self) -> str | None:
        """Return the most recently written batch ID, used to detect retried batches."""
        return self._note()["batch"] if self.exists() else None

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is only valid until the next write."""
        return self._scan([self._folder])

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching the distinct `keys`, scanning only their partitions."""
        return join_to(
            self._scan_parts(self._parts_of(keys)), keys, keys.columns, "left_semi"
        )

    def replace(self, df: DataFrame, batch_id: str | None = None) -> "Table":
        """Overwrite the entire table with `df`."""
        if not self.exists() and self._folder.names():
            raise FileExistsError(
                f"{self._folder.path} holds something other than this table"
            )
        self._write(df, None, batch_id)
        return self

    def rewrite(
        self, affected_df: DataFrame, transform: Transform, batch_id: str | None = None
    ) -> "Table":
        """Rewrite the partitions in `affected_df` by applying `transform` to their stored rows."""
        partitions = self._parts_of(affected_df)
        self._write(transform(self._scan_parts(partitions)), partitions, batch_id)
        return self

    def upsert(
        self,
        updates: DataFrame,
        key_columns: Sequence[str],
        batch_id: str | None = None,
        merge: Transform | None = None,
    ) -> "Table":
        """Replace all rows that match `updates` on `key_columns`, and insert unmatched updates.

        If `merge` is given, it is applied to the union of the matched rows and the updates, and its
        result is written instead. Retrying the latest `batch_id` is idempotent.
        """
        if not self.exists():
            return self.replace(updates, batch_id)
        if merge and batch_id and batch_id == self.last_batch():
            return self
        keys = updates.select(*key_columns).distinct()

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            upserts = updates
            if merge:
                upserts = merge(
                    join_to(existing_df, keys, key_columns, "left_semi").unionByName(
                        updates
                    )
                )
            return join_to(existing_df, keys, key_columns, "left_anti").unionByName(
                upserts
            )

        with cached(updates):
            return self.rewrite(updates, apply_updates, batch_id)

    def _parts_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition paths for `df`, or None if the table is unpartitioned.

        The number of paths collected to the driver is bounded by the date range.
        """
        if not self._layout:
            return None
        values = (
            F.ifnull(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self._layout
        )
        path = F.format_string("/".join(f"{name}=%s" for name in self._layout), *values)
        paths = df.withColumns(self._within_day).select(path).distinct()
        return sorted(path for (path,) in paths.collect())

    def _scan_parts(self, partitions: list[str] | None) -> DataFrame:
        return (
            self.read()
            if partitions is None
            else self._scan([self._folder / p for p in partitions])
        )

    def _scan(self, folders: list[Folder]) -> DataFrame:
        schema = StructType.fromJson(self._note()["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*(f.path for f in folders if f.exists())).select(
            *schema.names
        )

    def _note(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        self._install_pending()
        return json.loads(self._folder.read_text(_METADATA_FILE))

    def _write(
        self, df: DataFrame, partitions: list[str] | None, batch_id: str | None
    ) -> None:
        self._install_pending()
        metadata = {
            "schema": df.schema.jsonValue(),
            "batch": batch_id or self.last_batch(),
        }
        if self._layout:
            df = rebalance_for_write(df.withColumns(self._within_day), *self._layout)
        with self._pending.staged() as staging:
            df.write.partitionBy(*self._layout).parquet(staging.path)
            for partition in partitions or []:
                (staging / partition).create()
            staging.write_text(
                _METADATA_FILE, json.dumps({**metadata, "parts": partitions})
            )
        self._install_pending()

    def _install_pending(self) -> None:
        """Commit a staged write by renaming it into the table.

        Committed entries are moved out of the pending folder, so an interrupted commit can resume.
        """
        if not self._pending.exists():
            return
        archive = self.replaced / uuid.uuid4().hex
        if (self._pending / _METADATA_FILE).exists():
            partitions = json.loads(self._pending.read_text(_METADATA_FILE))["parts"]
            for name in [""] if partitions is None else [*partitions, _METADATA_FILE]:
                source = self._pending / name
                target = self._folder / name
                if source.exists():
                    if target.exists():
                        target.rename(archive / name)
                    source.rename(target)
        if self._pending.exists():
            self._pending.rename(archive / "_installed")
