"""Tests for reading gzip objects from table- and file-backed stores. Corrupt files are synthetic."""

import gzip
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from glucostride.operators.unpacking import read_files
from glucostride.plans.inputs import BUCKET, FOLDER
from glucostride.sources.object_stores import file_size, open_store
from tests.building import (
    write_feed_files,
    append_rows,
    make_df,
    record_line,
    gzip_lines,
    collect_rows,
    make_bucket_object,
)

VALID_GZIP = gzip_lines(record_line("a", 0), record_line("a", 1))


def unpack(spark, contents):
    return read_files(
        make_df(spark, list(contents.items()), "name string, gz_bytes binary")
    )


@pytest.fixture(params=["table", "files"])
def store(request, spark, tmp_path):
    files = {"a.gz": VALID_GZIP, "old/b c%20é.gz": gzip_lines(record_line("b", 0))}
    if request.param == "files":
        (tmp_path / "outside.gz").write_bytes(VALID_GZIP)
        return open_store(spark, write_feed_files(tmp_path, files))
    append_rows(
        tmp_path, bucket_objects=[make_bucket_object(*file) for file in files.items()]
    )
    return open_store(spark, f"{tmp_path}/bucket_objects.parquet")


def test_unreadable_file_yields_one_error_row_and_no_lines(spark):
    contents = {
        "absent": None,
        "bad checksum": VALID_GZIP[:-8] + bytes(8),
        "cut": VALID_GZIP[:-1],
        "cut second member": VALID_GZIP + VALID_GZIP[:20],
        "empty": b"",
        "no text": gzip.compress(b""),
        "padded": VALID_GZIP + b"\0",
        "plain": record_line("a", 0).encode(),
    }
    assert collect_rows(unpack(spark, contents), "name", "line_no", "reason") == [
        ("absent", None, "no_content"),
        ("bad checksum", None, "damaged"),
        ("cut", None, "damaged"),
        ("cut second member", None, "damaged"),
        ("empty", None, "no_content"),
        ("no text", None, "no_lines"),
        ("padded", None, "damaged"),
        ("plain", None, "damaged"),
    ]


def test_line_numbers_span_gzip_members_and_invalid_lines_are_isolated(spark):
    raw_bytes = (
        f"{record_line('a', 0)}\r\n\n".encode()
        + b'{"account": "\xff"}\n'
        + record_line("é", 1).encode()
    )
    content = gzip.compress(raw_bytes[:-20]) + gzip.compress(raw_bytes[-20:])
    assert collect_rows(
        unpack(spark, {"f": content}), "line_no", "account", "reason"
    ) == [
        (1, "a", None),
        (2, None, "blank"),
        (3, None, "bad_encoding"),
        (4, "é", None),
    ]


def test_large_file_is_fully_read_and_evenly_partitioned(spark):
    rng, n_lines = Random(0), 30_000
    content = gzip_lines(
        *(record_line("a", 0, n, rng.random()) for n in range(1, n_lines + 1))
    )
    correctly_numbered_df = unpack(spark, {"f": content}).filter(
        F.col("steps_count") == F.col("line_no")
    )
    partition_sizes = [
        size
        for _, size in correctly_numbered_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == n_lines
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


def test_listing_returns_full_object_names(store):
    assert collect_rows(
        store.listing(BUCKET, FOLDER), "bucket_name", "object_name"
    ) == [
        (BUCKET, "data/a.gz"),
        (BUCKET, "data/old/b c%20é.gz"),
    ]


def test_read_lines_reads_once_per_request_and_matches_names_exactly(spark, store):
    unmatched_names = [
        "data//a.gz",
        "data/A.gz",
        "data/old",
        "data/../../outside.gz",
        "data/" + "x" * 300,
    ]
    names = ["data/a.gz", "data/a.gz", "data/old/b c%20é.gz", *unmatched_names]
    requests = [(BUCKET, name) for name in names] + [
        ("..", "outside.gz"),
        ("other", "data/a.gz"),
    ]
    requests_df = make_df(spark, requests, "bucket_name string, object_name string")
    lines_df = store.read_lines(requests_df)
    assert collect_rows(lines_df.groupBy("account", "reason").count()) == [
        (None, "missing_object", len(unmatched_names) + 2),
        ("a", None, 4),
        ("b", None, 1),
    ]


def test_file_size_allows_object_store_names_over_local_filename_limit():
    store = SimpleNamespace(
        type_name="s3", get_file_info=lambda path: SimpleNamespace(size=7)
    )
    assert file_size(store, "bucket", "data/" + "x" * 300) == 7
