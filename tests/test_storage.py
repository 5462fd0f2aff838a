"""Tests for tables, batch logs, topics and the shared directory."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glucostride import schemas, workspace
from glucostride.session import temporary_defaults
from glucostride.sources import topics
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder
from glucostride.sources.table import Table, partition_by_hash, partition_by_hour
from tests.building import at, make_df, collect_rows
from tests.crashing import Crash, crash_after_renames

DATED_SCHEMA = "key string, value bigint, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("made-up failure").cast("bigint"))


@pytest.mark.parametrize("layout", ["none", "day", "bucket"])
def test_all_readers_see_only_current_rows_after_upserts(spark, tmp_path, layout):
    table = Table(
        spark,
        tmp_path,
        layout != "none",
        partition_by_hash("key") if layout == "bucket" else None,
    )
    unchanged_rows = [("kept", 0, MONDAY)] * 2
    table.replace(
        make_df(spark, unchanged_rows + [(None, 0, TUESDAY)] * 2, DATED_SCHEMA)
    )
    latest_by_key = {}
    for batch_id, key in enumerate([None, "a", "b", "a"], start=1):
        latest_by_key[key] = (key, batch_id, TUESDAY)
        table.upsert(
            make_df(spark, [latest_by_key[key]], DATED_SCHEMA),
            ["key"],
            f"batch {batch_id}",
        )
    expected = collect_rows(
        make_df(spark, unchanged_rows + list(latest_by_key.values()), DATED_SCHEMA)
    )
    assert collect_rows(table.read()) == expected and table.last_batch() == "batch 4"
    assert (
        collect_rows(spark.read.parquet(str(tmp_path)), "key", "value", "day")
        == expected
    )
    assert sum(
        pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet")
    ) == len(expected)


def test_upsert_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    table = Table(
        spark, tmp_path, by_day=True, within_day=partition_by_hour(F.col("value"))
    )
    table.replace(
        make_df(
            spark, [("a", hour * 3_600, MONDAY) for hour in range(24)], DATED_SCHEMA
        )
    )
    unaffected_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "hour=5"
    ]
    for file in unaffected_files:
        file.write_text("damaged for the test, so that reading it would fail")
    updates_df = make_df(spark, [("b", 5 * 3_600, MONDAY)], DATED_SCHEMA)
    table.upsert(updates_df, ["value"], merge=lambda combined_df: combined_df)
    assert collect_rows(table.read_keys(updates_df.select("value", "day")), "key") == [
        ("a",),
        ("b",),
    ]
    assert len(unaffected_files) == 23 and all(
        file.exists() for file in unaffected_files
    )


@pytest.mark.parametrize("n_renames", range(1, 7))
def test_interrupted_renames_complete_on_next_access(spark, tmp_path, n_renames):
    table = Table(spark, tmp_path, by_day=True).replace(
        make_df(spark, [("a", 1, MONDAY)], DATED_SCHEMA)
    )
    updates = [("a", 2, MONDAY), ("b", 3, TUESDAY)]
    with pytest.raises(Crash), crash_after_renames(n_renames):
        table.upsert(make_df(spark, updates, DATED_SCHEMA), ["key"], "second")
    assert collect_rows(table.read()) == updates and table.last_batch() == "second"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path).replace(
        make_df(spark, [("a", 1, MONDAY)], DATED_SCHEMA)
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_column(table.read()))
    assert collect_rows(table.read()) == [("a", 1, MONDAY)]
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert collect_rows(table.read()) == [("a", 2, MONDAY)]


def test_read_keys_returns_current_matching_rows(spark, tmp_path):
    table = Table(spark, tmp_path, by_day=True)
    table.replace(
        make_df(
            spark,
            [("a", 1, MONDAY), ("a", 2, TUESDAY), ("b", 3, TUESDAY)],
            DATED_SCHEMA,
        )
    )
    table.upsert(make_df(spark, [("a", 4, TUESDAY)], DATED_SCHEMA), ["key", "day"])
    keys_df = make_df(spark, [("a", TUESDAY), ("c", TUESDAY)], "key string, day date")
    assert collect_rows(table.read_keys(keys_df)) == [("a", 4, TUESDAY)]


def test_replace_rejects_folder_with_non_table_content(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError, match="something other"):
        Table(spark, tmp_path).replace(spark.range(1))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, tmp_path).read()


def test_staged_folder_does_not_overwrite_existing_target(spark, tmp_path):
    folder = Folder(spark, tmp_path / "target")
    with pytest.raises(FileExistsError), folder.staged() as staging:
        staging.write_text("mine", "")
        folder.write_text("theirs", "")
    assert folder.names() == ["theirs"]


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, tmp_path, DATED_SCHEMA)
    batch_df = make_df(spark, [("a", MONDAY)], "key string, day date")
    assert log.read().isEmpty()
    with pytest.raises(SparkRuntimeException):
        log.append(with_failing_column(batch_df.repartition(2)), "first")
    assert log.batches() == []
    for batch_id in ("first", "second", "first"):
        log.append(batch_df, batch_id)
    assert collect_rows(log.read()) == [("a", None, MONDAY)] * 2
    assert collect_rows(log.read("second")) == [("a", None, MONDAY)]


def test_open_topic_resolves_kafka_uri_or_folder_path(spark, tmp_path):
    topic = topics.open_topic(
        spark, "kafka://one.invalid:9092/steps?maxOffsetsPerTrigger=5"
    )
    assert topic.name == "steps"
    assert topic.options == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert isinstance(topics.open_topic(spark, str(tmp_path)), topics.FolderTopic)


def test_messages_round_trip_through_kafka_records(spark):
    rows = [(1, at(0), "é😀", "", at(600.5)), (2, at(0), "plain", None, None)]
    produced_df = topics.to_kafka_records(make_df(spark, rows, schemas.TOPIC_MESSAGES))
    assert collect_rows(produced_df, "key", "value") == [
        (None, b"plain"),
        (b"", "é😀".encode()),
    ]
    broker_metadata = {"offset": F.lit(5), "timestamp": F.lit(at(2))}
    consumed_df = produced_df.withColumns(
        {"partition": F.isnull("key").cast("int"), **broker_metadata}
    )
    assert collect_rows(topics.from_kafka_records(consumed_df)) == [
        (5, 2, "é😀", "", 600.5),
        (2**48 + 5, 2, "plain", None, None),
    ]


def test_partitioned_topic_assigns_contiguous_offsets_and_preserves_per_key_order(
    spark, tmp_path
):
    topic = topics.PartitionedTopic(spark, tmp_path, n_partitions=8)
    for batch_id, window_ends in (
        ("first", (1_200, 600)),
        ("second", (1_800,)),
        ("first", (1_200, 600)),
    ):
        rows = [("x", "k" * n, at(end)) for n in range(100) for end in window_ends]
        topic.publish(
            make_df(spark, rows, "payload string, key string, window_end timestamp"),
            batch_id,
        )
    partition, offset = topics.partition_and_offset(F.col("message_id"))
    records = collect_rows(topic.read().select(partition, offset, "key", "window_end"))
    partition_sizes = Counter(record[0] for record in records)
    assert (
        len(partition_sizes) >= 4
        and len({(record[0], record[2]) for record in records}) == 100
    )
    assert [record[:2] for record in records] == [
        (p, n) for p in partition_sizes for n in range(partition_sizes[p])
    ]
    sorted_by_key = sorted(records, key=lambda record: record[2])
    assert [record[3] for record in sorted_by_key] == [600, 1_200, 1_800] * 100


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_defaults_preserve_session_config_and_are_unset_on_exit(
    spark, configure
):
    configure({"spark.test.chosen": "mine"})
    defaults = {"spark.test.chosen": "default", "spark.test.open": "default"}
    with temporary_defaults(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["mine", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["mine", None]
