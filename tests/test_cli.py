"""End-to-end CLI tests using real gzip files and folder-backed topics."""

import pytest

from glucostride import cli
from glucostride.jobs.recommendation_table import RecommendationTable
from glucostride.operators.parsing import valid_step_messages
from glucostride.plans.inputs import BUCKET
from glucostride.sources.table import Table
from glucostride.sources.topics import FolderTopic
from glucostride.streaming.ingestion import Landing
from tests.building import (
    write_feed_files,
    append_rows,
    at,
    record_line,
    gzip_lines,
    make_reading,
    record_file_name,
    collect_rows,
    make_bucket_object,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def feed(tmp_path):
    """Create a bucket with two record files and return the CLI options that point to it."""
    files = {
        record_file_name(0, 1, time): gzip_lines(record_line("01", time, 5, 150.0))
        for time in (0, 60)
    }
    write_feed_files(tmp_path / "buckets", files)
    return f"--store ~/buckets --bucket {BUCKET}"


def test_monitor_produces_step_counts_and_recommendations_from_announced_files(
    spark, tmp_path, run, feed
):
    run(f"announce {feed} --topic ~/input --now 2025-03-09T00:00:10")
    run(
        "monitor --subscription ~/input --store ~/buckets --work-dir ~/work --step-topic ~/steps "
        "--output-table ~/table --model dry-run --drain"
    )
    steps_df = valid_step_messages(FolderTopic(spark, tmp_path / "steps").read())
    assert collect_rows(steps_df, "account", "total_steps") == [("01", 10)]
    recommendations_df = RecommendationTable(spark, tmp_path / "table").read()
    assert collect_rows(recommendations_df, "window_end", "recommendation")[0] == (
        300,
        "high_active",
    )


def test_announce_with_record_dir_publishes_each_file_once(spark, tmp_path, run):
    objects = [
        make_bucket_object(record_file_name(0, 1, time), b"") for time in (120, 240)
    ]
    append_rows(tmp_path, bucket_objects=objects)
    for now in ("00:00:10", "00:01:10"):
        run(
            f"announce --store ~/bucket_objects.parquet --bucket {BUCKET} --topic ~/input "
            f"--record-dir ~/record --now 2025-03-09T{now}"
        )
    assert collect_rows(
        FolderTopic(spark, tmp_path / "input").read(), "publish_time"
    ) == [(0,), (60,)]


def test_watch_ingests_only_new_files(spark, tmp_path, run, feed):
    run(f"watch {feed} --work-dir ~/work")
    content = gzip_lines(record_line("new", 0))
    write_feed_files(
        tmp_path / "buckets",
        {"_b.gz": content, "new.tmp": content, "old/new.gz": content},
    )
    write_feed_files(tmp_path / "buckets", {"empty.gz": b""})
    for _ in range(2):
        run(f"watch {feed} --work-dir ~/work")
    landing_zone = Landing(spark, tmp_path / "work")
    assert collect_rows(landing_zone.readings.read(), "account") == [
        ("01",),
        ("01",),
        ("new",),
    ]
    quarantined_rows = collect_rows(
        landing_zone.quarantine.read(), "object_name", "reason"
    )
    assert quarantined_rows == [("data/empty.gz", "no_content")]


def test_expire_rolls_up_old_readings_in_archive_written_by_job(spark, tmp_path, run):
    append_rows(tmp_path, readings=[make_reading("a", 0, 3), make_reading("a", 600, 4)])
    run("run expire_raw_readings --data-dir ~ --work-dir ~ --n-runs 1")
    run(
        "expire --archive ~/archive --aggregate-table ~/folded --now 2025-03-10T00:05:00"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/folded"), "total_steps") == [
        (3,)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/archive"), "steps_count") == [
        (4,)
    ]


def test_rebuild_counts_source_files_per_window(spark, tmp_path, run, feed):
    run(f"rebuild {feed} --output-table ~/summaries --quarantine-table ~/quarantine")
    summaries_df = Table(spark, tmp_path / "summaries").read()
    assert collect_rows(summaries_df, "window_end", "total_steps", "n_files")[0] == (
        300,
        10,
        2,
    )


def test_inventory_replaces_bucket_listing(spark, tmp_path, run):
    listed = record_file_name(0, 1, 120)
    unlisted = record_file_name(0, 2, 120)
    files = {
        listed: gzip_lines(record_line("01", 120, 4)),
        unlisted: gzip_lines(record_line("02", 120, 5)),
    }
    write_feed_files(tmp_path / "buckets", files)
    append_rows(tmp_path, bucket_objects=[make_bucket_object(listed, files[listed])])
    objects_df = spark.read.parquet(f"{tmp_path}/bucket_objects.parquet")
    objects_df.drop("gz_bytes").write.parquet(f"{tmp_path}/inventory")
    feed_options = f"--store ~/buckets --inventory ~/inventory --bucket {BUCKET}"
    run(f"announce {feed_options} --topic ~/input --now 2025-03-09T00:00:10")
    assert FolderTopic(spark, tmp_path / "input").read().count() == 1
    run(f"watch {feed_options} --work-dir ~/work")
    assert collect_rows(
        Landing(spark, tmp_path / "work").readings.read(), "account"
    ) == [("01",)]
    run(
        f"rebuild {feed_options} --output-table ~/summaries --quarantine-table ~/quarantine"
    )
    assert set(
        collect_rows(Table(spark, tmp_path / "summaries").read(), "account")
    ) == {("01",)}


def test_run_accepts_job_parameters_as_flags(spark, tmp_path, run, capsys):
    append_rows(tmp_path, readings=[make_reading("a", 0, 3)])
    run(
        "run account_summary_custom_windows --data-dir ~ --output ~/result "
        "--period 60 --steps-length 60 --glucose-length 120"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_rows(result_df, "window_end", "total_steps") == [(60, 3), (120, 0)]
    run("run recommend_archive --data-dir ~ --model rules --work-dir ~/work")
    assert "in_range_active" in capsys.readouterr().out


def test_timestamps_default_to_utc():
    assert (
        cli.instant("2025-03-09T00:00:00")
        == cli.instant("2025-03-09T01:00:00+01:00")
        == at(0)
    )
