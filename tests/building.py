"""Builders for small test inputs. All accounts, readings, messages and replies are synthetic."""

import gzip
import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from glucostride import schemas
from glucostride.plans.inputs import BUCKET, FOLDER
from glucostride.sources.datasets import TABLE_SCHEMAS

# All test timestamps are offsets in seconds from midnight on 2025-03-09 UTC.
MIDNIGHT = 1_741_478_400

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_file_counter = count()


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(MIDNIGHT + seconds, UTC)


def make_reading(account, seconds, steps=0, level=100.0, received=None) -> tuple:
    """Build a `readings` row. The arrival time, `received`, defaults to the event time."""
    arrival_time = at(seconds if received is None else received)
    return account, float(MIDNIGHT + seconds), steps, level, arrival_time


def record_line(account, seconds, steps=0, level=100.0) -> str:
    return json.dumps(
        dict(zip(schemas.RECORD_FIELDS, [account, MIDNIGHT + seconds, steps, level]))
    )


def gzip_lines(*lines: str) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def record_file_name(shard, offset, seconds: int) -> str:
    return f"records_{shard}_{offset}_{MIDNIGHT + seconds}.gz"


def make_bucket_object(file_name, content, updated=-3_600, bucket=BUCKET) -> tuple:
    """Build a `bucket_objects` row."""
    return bucket, f"{FOLDER}/{file_name}", len(content or b""), at(updated), content


def announcement_payload(file_name: str, /, **overrides) -> str:
    values = ["1", "2025-03-09T00:00:00", BUCKET, FOLDER, file_name]
    return json.dumps(dict(zip(schemas.ANNOUNCEMENT_FIELDS, values)) | overrides)


def step_message(account, steps) -> str:
    return json.dumps(json.dumps({"account": account, "total_steps": steps}))


def recommendation_payload(account, steps, level, text) -> str:
    return json.dumps(
        dict(zip(schemas.RECOMMENDATION_FIELDS, [account, steps, level, text]))
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = schemas.READINGS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_rows(data_dir: Path, **tables: list[tuple]) -> str:
    """Append rows to each named table as a new Parquet file and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(rows, TABLE_SCHEMAS[name])
        pq.write_table(table, table_dir / f"part-{next(_file_counter)}.parquet")
    return str(data_dir)


def write_feed_files(root: Path, files: dict[str, bytes]) -> str:
    """Write files to the feed directory under `root` and return the root path."""
    for name, content in files.items():
        path = root / BUCKET / FOLDER / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, nulls first, with timestamps converted to seconds since `MIDNIGHT`."""
    rows = [
        tuple(
            x.timestamp() - MIDNIGHT if isinstance(x, datetime) else x
            for x in row.values()
        )
        for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
