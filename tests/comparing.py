"""Helpers for comparing a job's output with the result of its SQL definition in DuckDB."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from glucostride.plans import sql
from glucostride.sources.datasets import TABLE_SCHEMAS
from tests import brute_force

DEFINITIONS = sql.load_queries() | sql.load_unpacked_queries()
PARTIAL_DEFINITIONS = sql.load_partial_queries()

_OBJECT_KEY_FIELDS = [("bucket_name", "string"), ("object_name", "string")]
_UNPACKED_SCHEMA = pa.schema(
    [
        *_OBJECT_KEY_FIELDS,
        ("status", "string"),
        ("n_bytes", "int64"),
        ("n_lines", "int64"),
    ]
)
_LINES_SCHEMA = pa.schema(
    [
        *_OBJECT_KEY_FIELDS,
        ("line_no", "int64"),
        ("reason", "string"),
        ("raw_text", "string"),
        ("account", "string"),
        ("epoch_time", "double"),
        ("steps_count", "int64"),
        ("glucose_level", "double"),
    ]
)


@cache
def database(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Load the tables and decompressed gzip objects of `data_dir` into an in-memory DuckDB."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = data_dir / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{pattern}')")
    object_rows, line_rows = [], []
    bucket_contents = connection.sql(
        "SELECT bucket_name, object_name, gz_bytes FROM bucket_objects"
    )
    for bucket, name, content in bucket_contents.fetchall():
        key = {"bucket_name": bucket, "object_name": name}
        status, decompressed = brute_force.gunzip(content)
        lines = brute_force.split_lines(decompressed)
        object_rows.append(
            dict(key, status=status, n_bytes=len(decompressed), n_lines=len(lines))
        )
        for line_no, line in enumerate(lines, start=1):
            reason, reading = brute_force.decode_line(line)
            raw_text = line.decode(errors="replace") if reason else None
            line_rows.append(
                dict(key, line_no=line_no, reason=reason, raw_text=raw_text, **reading)
            )
    connection.register(
        "unpacked_objects", pa.Table.from_pylist(object_rows, _UNPACKED_SCHEMA)
    )
    connection.register("object_lines", pa.Table.from_pylist(line_rows, _LINES_SCHEMA))
    return connection


def assert_matches_sql_definition(
    result_df: DataFrame, job_name: str, data_dir: Path
) -> None:
    expected = (
        database(data_dir)
        .sql((DEFINITIONS | PARTIAL_DEFINITIONS)[job_name])
        .to_arrow_table()
    )
    actual = result_df.toArrow()
    if job_name in PARTIAL_DEFINITIONS:
        actual = actual.select(expected.column_names)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Payloads are compared as JSON."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns):
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        values = values.to_pylist()
        columns.append(
            list(map(_decode_payload, values)) if name == "payload" else values
        )
    is_approximate = [
        pa.types.is_floating(field.type) or field.name == "payload"
        for field in table.schema
    ]

    def exact_first_sort_key(row: tuple) -> list[str]:
        return [
            repr(row[i])
            for i in sorted(range(len(row)), key=is_approximate.__getitem__)
        ]

    return sorted(zip(*columns), key=exact_first_sort_key)


def _decode_payload(payload: str | None):
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return payload
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return (
        ("encoded again", _decode_payload(value)) if isinstance(value, str) else payload
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
