"""Tests that restarted, crashed or rerun jobs produce the same output as a single clean run."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.operators.joins import estimate_row_bytes
from glucostride.plans import catalog
from glucostride.sources.datasets import read_table
from tests.building import append_rows
from tests.comparing import assert_matches_sql_definition
from tests.crashing import Crash, crash_after
from tests.odd_tables import odd_tables

JOBS = catalog.jobs()


@pytest.mark.parametrize(
    ("job", "streamed", "writes_per_batch"),
    [
        ("ingest_announced_files", "announcements", 2),
        ("ingest_each_file_once", "announcements", 3),
        ("ingest_folder_files", "bucket_objects", 2),
        ("load_recommendation_messages", "recommendation_messages", 2),
        ("stream_account_status", "readings", 1),
        ("stream_daily_step_goal", "readings", 1),
        ("stream_dedup_readings", "readings", 1),
        ("stream_feed_throughput", "announcements", 2),
        ("stream_late_readings", "readings", 1),
        ("stream_summary_revisions", "readings", 1),
        ("stream_wear_sessions", "readings", 1),
    ],
)
def test_stream_with_out_of_order_batches_recovers_from_crash_after_each_write(
    spark, configure, odd_dir, tmp_path, job, streamed, writes_per_batch
):
    def run_job():
        return JOBS[job](spark, str(tmp_path), work_dir=f"{tmp_path}/work")

    configure({settings.BATCH_BYTES: 1})
    batch_1, batch_2, batch_3, batch_4 = (
        odd_tables()[streamed][start::4] for start in range(4)
    )
    append_rows(tmp_path, **(odd_tables() | {streamed: batch_1}))
    run_job()
    append_rows(tmp_path, **{streamed: batch_2})
    for _ in range(writes_per_batch):
        with pytest.raises(StreamingQueryException, match="Crash after"), crash_after(
            1
        ):
            run_job()
    for batch in (batch_3, batch_4):
        append_rows(tmp_path, **{streamed: batch})
    assert_matches_sql_definition(run_job(), job, odd_dir)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("stream_glucose_alerts", "/alert_topic/"),
        ("stream_match_output_topics", "/output/"),
        ("stream_summary_with_lateness", "/output/"),
    ],
)
def test_stream_recovers_from_crash_after_closing_windows(
    spark, odd_dir, tmp_path, job, output
):
    with pytest.raises(StreamingQueryException, match="Crash after"), crash_after(
        2, output
    ):
        JOBS[job](spark, str(odd_dir), work_dir=str(tmp_path))
    assert_matches_sql_definition(
        JOBS[job](spark, str(odd_dir), work_dir=str(tmp_path)), job, odd_dir
    )


@pytest.mark.parametrize(
    ("job", "largest_table"),
    [
        ("ingest_announced_files", "announcements"),
        ("ingest_each_file_once", "announcements"),
        ("publish_recommendations", "announcements"),
        ("publish_step_counts", "announcements"),
        ("run_monitoring_app", "announcements"),
        ("stream_glucose_alerts", "readings"),
        ("stream_match_output_topics", "recommendation_messages"),
        ("stream_summary_with_lateness", "readings"),
    ],
)
def test_multi_span_replay_resumes_after_crash(
    spark, configure, odd_dir, tmp_path, job, largest_table
):
    input_df = read_table(spark, odd_dir, largest_table)
    configure(
        {
            settings.BATCH_BYTES: input_df.agg(
                F.sum(estimate_row_bytes(input_df))
            ).first()[0]
            // 3
            + 1
        }
    )
    with pytest.raises(StreamingQueryException, match="Crash after"), crash_after(
        3, "/batch="
    ):
        JOBS[job](spark, str(odd_dir), work_dir=str(tmp_path))
    assert_matches_sql_definition(
        JOBS[job](spark, str(odd_dir), work_dir=str(tmp_path)), job, odd_dir
    )
    assert len(list(tmp_path.rglob("sorted/span=*"))) >= 3


@pytest.mark.parametrize(
    "job",
    [
        "backfill_summary_from_bucket",
        "compact_reading_archive",
        "compact_recommendation_table",
        "keyed_topic_round_trip",
        "merge_backfill_readings",
        "quarantine_record_lines",
        "refresh_backfilled_windows",
        "retry_empty_recommendations",
        "stage_archive_as_feed",
        "upsert_recommendation_table",
    ],
)
def test_batch_job_recovers_from_crash_and_is_idempotent(spark, odd_dir, tmp_path, job):
    def run_job():
        return JOBS[job](spark, str(odd_dir), work_dir=str(tmp_path))

    with pytest.raises(Crash), crash_after(1):
        run_job()
    run_job()
    assert_matches_sql_definition(run_job(), job, odd_dir)
