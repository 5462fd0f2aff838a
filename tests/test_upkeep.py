"""Tests for the on-disk output of maintenance jobs. Invalid rows and messages are synthetic."""

import json
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from glucostride import settings
from glucostride.jobs.retention import expire_readings
from glucostride.operators.readings import with_day
from glucostride.plans import ingesting, recommending, topic_streams, upkeep
from glucostride.sources.table import Table
from glucostride.sources.topics import FolderTopic
from tests.building import (
    MIDNIGHT,
    append_rows,
    at,
    make_df,
    record_line,
    make_reading,
    collect_rows,
)
from tests.crashing import Crash, crash_after


def test_compaction_writes_balanced_files_despite_account_skew(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rng = Random(3)
    rows = [
        make_reading(
            rng.choice(["00", "00", str(n)]), rng.uniform(0, 86_400), n, rng.random()
        )
        for n in range(20_000)
    ]
    unusable_rows = [make_reading(None, 0), make_reading("a", -2e9, received=0)]
    data_dir = append_rows(tmp_path, readings=rows + unusable_rows)
    upkeep.compact_reading_archive(spark, data_dir, str(tmp_path))
    files = (tmp_path / "archive").glob("day=2025-03-09/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == len(rows)
    assert len(row_counts) >= 4 and max(row_counts) < 2 * min(row_counts)
    quarantined_df = Table(spark, tmp_path / "quarantine").read()
    assert collect_rows(quarantined_df, "reason") == [("bad_account",), ("bad_time",)]


def test_backfill_updates_only_affected_windows(spark, tmp_path):
    readings = [
        make_reading("a", 0, 5),
        make_reading("a", 600, 6),
        make_reading("b", 0, None),
    ]
    uploads = [
        record_line("a", 0, 99),
        record_line("a", 1, 1),
        record_line("a", 1, 2),
        record_line("c", 0, None),
    ]
    lines = [("f", line_no, text) for line_no, text in enumerate(uploads)]
    data_dir = append_rows(tmp_path, readings=readings, record_lines=lines)
    columns = ("account", "window_end", "total_steps")
    for _ in range(2):
        changed_df = upkeep.refresh_backfilled_windows(spark, data_dir, str(tmp_path))
        totals = collect_rows(Table(spark, tmp_path / "step_totals").read(), *columns)
        assert totals == [("a", 600, 7), ("a", 1200, 6), ("b", 600, 0), ("c", 600, 0)]
    assert collect_rows(changed_df, "account", "window_end") == [("a", 600), ("c", 600)]


def test_republished_messages_match_returned_recommendations(spark, odd_dir, tmp_path):
    published_df = recommending.republish_stored_recommendations(
        spark, str(odd_dir), str(tmp_path)
    )
    messages_df = FolderTopic(spark, tmp_path).read()
    expected = collect_rows(published_df, "account", "window_end", "payload")
    assert collect_rows(messages_df, "key", "window_end", "payload") == expected
    assert (
        len(set(expected))
        < len(expected)
        == len(set(collect_rows(messages_df, "message_id")))
    )


def test_recommendations_without_an_account_are_quarantined_once(spark, tmp_path):
    null_account_row = (None, at(300), 1, 90.0, "made-up reply", at(301))
    data_dir = append_rows(
        tmp_path, stored_recommendations=[null_account_row, null_account_row]
    )
    for _ in range(2):
        assert recommending.compact_recommendation_table(
            spark, data_dir, str(tmp_path)
        ).isEmpty()
    assert (
        collect_rows(Table(spark, tmp_path / "quarantine").read(), "reason")
        == [("bad_account",)] * 2
    )


def test_invalid_recommendation_messages_are_quarantined_with_raw_text(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, recommendation_messages=[(1, at(0), '{"account": 1}')]
    )
    assert topic_streams.load_recommendation_messages(
        spark, data_dir, str(tmp_path)
    ).isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_rows(quarantined_df, "message_id", "reason", "raw_text") == [
        (1, "invalid_message", '{"account": 1}')
    ]


def test_retention_does_not_double_count_after_crash_between_table_writes(
    spark, tmp_path
):
    archive, rollup = (
        Table(spark, tmp_path / name, by_day=True) for name in ("raw", "folded")
    )
    rows = [
        make_reading("a", 0, 1),
        make_reading("a", 100, 2),
        make_reading("a", 1, 4, received=1_100),
    ]
    archive.replace(
        with_day(
            make_df(
                spark, [*rows, make_reading("a", 200, 8), make_reading("b", -1, 16)]
            )
        )
    )
    with pytest.raises(Crash), crash_after(1):
        expire_readings(archive, rollup, at(1_100), retention=1_000)
    assert collect_rows(rollup.read(), "account", "total_steps") == [
        ("a", 1),
        ("b", 16),
    ]
    for _ in range(2):
        expire_readings(archive, rollup, at(1_200), retention=1_000)
    assert collect_rows(rollup.read(), "n_readings", "total_steps") == [(1, 16), (3, 7)]
    retained_tables = [
        pq.ParquetFile(file).read() for file in (tmp_path / "raw").rglob("*.parquet")
    ]
    assert [
        steps for table in retained_tables for steps in table["steps_count"].to_pylist()
    ] == [8]


def test_staged_archive_can_be_ingested_as_feed(spark, tmp_path):
    rows = [
        make_reading("b", 59.5, 3, None),
        make_reading("b", 60, None),
        make_reading("a", 0, 1),
    ]
    data_dir = append_rows(tmp_path, readings=[*rows, make_reading(None, 0)])
    staging_dir = f"{tmp_path}/staged"
    upkeep.stage_archive_as_feed(
        spark, data_dir, n_shards=1, shift=600, work_dir=staging_dir
    )
    assert collect_rows(
        ingesting.ingest_folder_files(spark, staging_dir).drop("line_no", "day")
    ) == [
        (f"records_0_0_{MIDNIGHT + 600}.gz", "a", MIDNIGHT + 600, 1, 100),
        (f"records_0_1_{MIDNIGHT + 600}.gz", "b", MIDNIGHT + 659.5, 3, None),
        (f"records_0_1_{MIDNIGHT + 660}.gz", "b", MIDNIGHT + 660, None, 100),
    ]
    assert collect_rows(spark.read.parquet(f"{staging_dir}/quarantine"), "reason") == [
        ("bad_account",)
    ]


def test_staging_small_files_shuffles_columns_instead_of_json(
    spark, tmp_path, monkeypatch, capsys
):
    original_replace = Table.replace

    def explain_and_replace(table, df):
        df.explain("formatted")
        return original_replace(table, df)

    def extract_shuffle_inputs(plan):
        return re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", re.sub(r"#\d+L?", "", plan)
        )

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    data_dir = append_rows(
        tmp_path, readings=[make_reading("a", n) for n in range(200)]
    )
    files_df = upkeep.stage_archive_as_feed(spark, data_dir)
    write_shuffles = extract_shuffle_inputs(capsys.readouterr().out)
    assert write_shuffles == [
        "[device, minute, account, time, steps_count, glucose_level]"
    ]
    files_df.explain("formatted")
    read_shuffles = extract_shuffle_inputs(capsys.readouterr().out)
    assert (
        read_shuffles[0]
        == "[object_name, account, epoch_time, steps_count, glucose_level]"
    )


@pytest.mark.parametrize("limit", [500, 100_000], ids=["crowded", "not crowded"])
def test_large_and_small_staged_files_round_trip(spark, configure, tmp_path, limit):
    configure({settings.GROUP_ROWS: limit})
    rows = [make_reading("a", n / 64, n) for n in range(3_000)] + [
        make_reading("b", 1, 2, None)
    ]
    data_dir = append_rows(tmp_path, readings=rows)
    staging_dir = f"{tmp_path}/staged"
    files_df = upkeep.stage_archive_as_feed(
        spark, data_dir, shift=0, work_dir=staging_dir
    )
    assert collect_rows(files_df.drop("object_name")) == [
        ("a", 3_000, MIDNIGHT, MIDNIGHT + 2_999 / 64, sum(range(3_000)), 100),
        ("b", 1, MIDNIGHT + 1, MIDNIGHT + 1, 2, None),
    ]
    file_sizes = collect_rows(
        spark.read.parquet(f"{staging_dir}/bucket_objects.parquet"), "size_bytes"
    )
    assert file_sizes[0] < (1_000,) and file_sizes[1] > (10_000,)


def test_recovers_only_json_arrays_concatenated_objects_and_coercible_values(
    spark, tmp_path
):
    def make_record(time=5, **fields):
        return json.dumps({"account": "a", "time": time, **fields})

    recoverable = {
        f"[{make_record()} , {make_record(6)}]": [
            (1, 5, None, None),
            (2, 6, None, None),
        ],
        f" {make_record()}\t{make_record(note='}{')}": [
            (1, 5, None, None),
            (2, 5, None, None),
        ],
        make_record("5.5", steps_count="-3", glucose_level="1E2"): [(1, 5.5, -3, 100)],
        make_record("1970-01-01T01:00:00.5+01:00"): [(1, 0.5, None, None)],
        make_record("1000000000000"): [(1, 1e9, None, None)],
    }
    partially_recoverable = {f"[7, {make_record()}]": [(2, 5, None, None)]}
    unrecoverable = [
        *(make_record(time) for time in (" 5", "05", "+5", 999_999_999_999, 1e15)),
        make_record("1970-02-30T00:00:00"),
        *(make_record(steps_count=steps) for steps in ("1.0", "1e2", 1.5, str(2**63))),
        *(make_record(glucose_level=level) for level in ("HIGH", "1e999", "NaN")),
        *(
            make_record() + suffix
            for suffix in (make_record()[:-1], f",{make_record()}", " 1", "[]")
        ),
        *("", "[]", f"[[{make_record()}]]", make_record(account=7)),
    ]
    lines = [make_record(), *recoverable, *partially_recoverable, *unrecoverable]
    data_dir = append_rows(
        tmp_path, record_lines=[("f", n, line) for n, line in enumerate(lines)]
    )
    for _ in range(2):
        recovered_df = upkeep.recover_rejected_lines(spark, data_dir, str(tmp_path))
    assert collect_rows(recovered_df.drop("file_name", "account")) == [
        (lines.index(line), *part)
        for line, parts in (recoverable | partially_recoverable).items()
        for part in parts
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "reason IS NOT NULL"
    )
    assert collect_rows(quarantined_df, "raw_line") == sorted(
        (line,) for line in [*partially_recoverable, *unrecoverable]
    )
