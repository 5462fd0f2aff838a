"""Tests for the monitoring application using real gzip files. Malformed inputs are synthetic."""

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Event

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from glucostride.jobs.recommendation_table import RecommendationTable
from glucostride.models.text import RuleModel, TextModel
from glucostride.operators.parsing import (
    valid_recommendation_messages,
    valid_step_messages,
)
from glucostride.plans import monitoring
from glucostride.sources.object_stores import FileStore
from glucostride.sources.topics import FolderTopic
from glucostride.streaming.monitor import Monitor
from tests.building import (
    write_feed_files,
    announcement_payload,
    at,
    make_df,
    record_line,
    gzip_lines,
    collect_rows,
)
from tests.crashing import crash_after

FILES = {
    "first.gz": gzip_lines(record_line("a", 10, 3, 60.0), "{bad json"),
    "second.gz": gzip_lines(record_line("a", 310, 4, 100.0)),
    "third.gz": gzip_lines(record_line("b", 700, 1, None)),
    "damaged.gz": b"not gzip",
}


@pytest.fixture
def monitor(spark, tmp_path):
    return Monitor(
        spark,
        FolderTopic(spark, tmp_path / "input"),
        FileStore(spark, write_feed_files(tmp_path / "buckets", FILES)),
        str(tmp_path / "work"),
        step_topic=FolderTopic(spark, tmp_path / "steps"),
        recommendation_topic=FolderTopic(spark, tmp_path / "advice"),
        table=RecommendationTable(spark, tmp_path / "table"),
    )


def publish_announcements(monitor, *deliveries):
    rows = [
        (at(seconds), name and announcement_payload(name))
        for name, seconds in deliveries
    ]
    messages_df = make_df(monitor.spark, rows, "publish_time timestamp, payload string")
    monitor.subscription.publish(messages_df)


def read_step_counts(monitor):
    messages_df = valid_step_messages(monitor.step_topic.read())
    return collect_rows(messages_df, "account", "publish_time", "total_steps")


def read_recommendations(monitor):
    messages_df = valid_recommendation_messages(monitor.recommendation_topic.read())
    return collect_rows(messages_df, "account", "publish_time", "recommendation")


def stored(monitor):
    return collect_rows(monitor.table.read(), "account", "window_end", "recommendation")


def test_emits_closed_windows_and_restores_open_windows_after_restart(monitor):
    publish_announcements(
        monitor, ("first.gz", 20), ("damaged.gz", 30), ("gone.gz", 40), (None, 50)
    )
    publish_announcements(monitor, ("second.gz", 370))
    monitor.catch_up()
    assert read_step_counts(monitor) == []
    assert (
        read_recommendations(monitor) == stored(monitor) == [("a", 300, "low_active")]
    )

    publish_announcements(
        monitor, ("second.gz", 599), ("second.gz", 600), ("third.gz", 700)
    )
    monitor.catch_up(drain=True)
    assert read_step_counts(monitor) == [("a", 600, 3 + 4 + 4), ("b", 1200, 1)]
    assert read_recommendations(monitor) == stored(monitor)
    assert stored(monitor) == [
        ("a", 300, "low_active"),
        ("a", 600, "in_range_active"),
        ("a", 900, "in_range_idle"),
        ("a", 1200, "in_range_idle"),
        *(("b", end, "") for end in (900, 1200, 1500)),
    ]
    assert collect_rows(
        monitor.landing.quarantine.read(), "reason", "object_name", "raw_text"
    ) == [
        ("bad_json", "data/first.gz", "{bad json"),
        ("damaged", "data/damaged.gz", None),
        ("message_bad_json", None, None),
        ("missing_object", "data/gone.gz", None),
    ]


def test_crash_recovery_reuses_persisted_replies_for_topic_and_table(spark, monitor):
    calls = spark.sparkContext.accumulator(0)

    class NondeterministicModel(TextModel):
        def connect(self):
            return lambda prompt: calls.add(1) or uuid.uuid4().hex

    monitor = replace(monitor, model=NondeterministicModel())
    publish_announcements(monitor, ("first.gz", 20))
    for output in ("/replies/", "/advice/", "/_table.writes/"):
        with pytest.raises(StreamingQueryException, match="Crash after"):
            with crash_after(2 if output == "/replies/" else 1, below=output):
                monitor.catch_up(drain=True)
    monitor.catch_up(drain=True)
    assert read_recommendations(monitor) == stored(monitor)
    assert len(stored(monitor)) == calls.value == 3
    assert read_step_counts(monitor) == [("a", 600, 3)]


def test_run_fails_during_model_outage_and_resumes_after_recovery(monitor):
    class UnreachableModel(RuleModel):
        def reply(self, total_steps, avg_glucose):
            raise ConnectionError("made-up outage")

    monitor = replace(monitor, step_topic=None)
    publish_announcements(monitor, ("first.gz", 20))
    with pytest.raises(StreamingQueryException, match="a model call failed"):
        replace(monitor, model=UnreachableModel()).catch_up(drain=True)
    assert read_recommendations(monitor) == []
    monitor.catch_up(drain=True)
    assert [text for *_, text in read_recommendations(monitor)] == [
        "low_active",
        "low_idle",
        "low_idle",
    ]


def test_applies_lateness_file_deduplication_and_step_encoding_options(monitor):
    monitor = replace(monitor, recommendation_topic=None, table=None)
    monitor = replace(
        monitor, lateness=60, each_file_once=True, double_encode_steps=False
    )
    publish_announcements(
        monitor, ("first.gz", 20), ("first.gz", 30), ("second.gz", 659)
    )
    monitor.catch_up(drain=True)
    ((payload,),) = collect_rows(monitor.step_topic.read(), "payload")
    assert json.loads(payload) == {"account": "a", "total_steps": 7}


def test_serve_closes_windows_by_wall_clock_when_feed_is_idle(spark, monitor):
    publish_announcements(monitor, ("first.gz", 20))
    stop_event = Event()
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        serve_future = pool.submit(monitor.serve, 0.5, stop_event)
        try:
            while not (monitor.table.exists() and read_step_counts(monitor)):
                assert time.monotonic() < deadline and not serve_future.done()
                time.sleep(0.5)
        finally:
            stop_event.set()
    serve_future.result()
    assert read_step_counts(monitor) == [("a", 600, 3)]
    assert len(stored(monitor)) == 3
    assert spark.streams.active == []


def test_serve_archives_consumed_batches_without_data_loss(spark, monitor):
    monitor = replace(
        monitor, recommendation_topic=None, table=None, max_open_folders=2
    )
    publish_announcements(monitor, ("first.gz", 20))
    stop_event = Event()
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        serve_future = pool.submit(monitor.serve, 0.5, stop_event)
        try:
            while not (monitor.feed.has_retired_rows() and read_step_counts(monitor)):
                assert time.monotonic() < deadline and not serve_future.done()
                time.sleep(0.5)
        finally:
            stop_event.set()
    serve_future.result()
    assert read_step_counts(monitor) == [("a", 600, 3)]
    with pytest.raises(ValueError, match="would miss earlier readings"):
        replace(monitor, recommendation_topic=monitor.step_topic).catch_up()


def test_serve_propagates_query_failure_and_stops_streams(spark, monitor):
    publish_announcements(monitor, ("first.gz", 20))
    with pytest.raises(StreamingQueryException, match="Crash after"):
        with crash_after(1, below="/quarantine/"):
            monitor.serve(0.5)
    assert spark.streams.active == []


def test_task_retries_do_not_duplicate_output(monitor):
    class FlakyModel(RuleModel):
        def connect(self):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of a task")
            return super().connect()

    monitor = replace(monitor, step_topic=None, model=FlakyModel())
    publish_announcements(monitor, ("first.gz", 20), ("second.gz", 370))
    monitor.catch_up(drain=True)
    assert read_recommendations(monitor) == stored(monitor)
    assert collect_rows(
        monitor.table.read(), "window_end", "total_steps", "avg_glucose"
    ) == [
        (300, 3, 60),
        (600, 4, 80),
        (900, 0, 80),
        (1200, 0, 100),
    ]


def test_hosted_model_job_reports_dry_run_without_url(spark, odd_dir):
    replies_df = monitoring.hosted_model_recommendations(spark, str(odd_dir))
    outcomes_df = replies_df.select(
        "model", "status", replies_df.avg_glucose == 0
    ).distinct()
    assert collect_rows(outcomes_df) == [
        ("dry-run", "ok", False),
        ("dry-run", "refused", True),
    ]
