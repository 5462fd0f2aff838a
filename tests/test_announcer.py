import json

import pytest

from glucostride.jobs.announcer import Announcer
from glucostride.operators.parsing import valid_announcements
from glucostride.plans.inputs import BUCKET, FOLDER
from glucostride.sources.datasets import object_store
from glucostride.sources.topics import FolderTopic
from tests.building import (
    append_rows,
    at,
    record_file_name,
    collect_rows,
    make_bucket_object,
)
from tests.crashing import Crash, crash_after


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def announcer_of(spark, tmp_path, topic):
    def make_announcer(objects):
        store = object_store(spark, append_rows(tmp_path, bucket_objects=objects))
        return Announcer(store, topic, BUCKET, FOLDER, n_shards=2)

    return make_announcer


def read_announcements(topic):
    return collect_rows(valid_announcements(topic.read()), "file_name", "event_time")


def test_announces_files_up_to_three_minutes_after_start_of_minute(announcer_of, topic):
    objects = [
        make_bucket_object(record_file_name(1, 0, time), b"")
        for time in (-1, 0, 180, 181)
    ]
    announcer_of(objects).announce_fresh(at(41.5))
    assert read_announcements(topic) == [
        (record_file_name(1, 0, 0), 41.5),
        (record_file_name(1, 0, 180), 41.5),
    ]


def test_announces_only_record_files_in_configured_bucket_and_shards(
    announcer_of, topic
):
    name = record_file_name(1, "007", 0)
    ignored_names = ["", "notes.txt", f"{name}/", f"old/{name}", name.upper()]
    ignored_names += [record_file_name(shard, 7, 0) for shard in ("01", 2, 11)]
    objects = [
        make_bucket_object(file_name, None) for file_name in [name, *ignored_names]
    ]
    announcer = announcer_of(
        [*objects, make_bucket_object(record_file_name(0, 0, 0), b"", bucket="other")]
    )
    announcer.announce_fresh(at(0))
    announcer.announce_fresh(at(0))
    assert [
        json.loads(payload) for (payload,) in collect_rows(topic.read(), "payload")
    ] == [
        {
            "account_id": "1007",
            "event_time": "2025-03-09T00:00:00",
            "bucket_name": BUCKET,
            "folder_name": FOLDER,
            "file_name": name,
        }
    ]


@pytest.mark.parametrize(
    "n_writes", [1, 2], ids=["after recording", "after publishing"]
)
def test_resumed_schedule_announces_each_file_exactly_once(
    announcer_of, topic, tmp_path, n_writes
):
    updated_by_file_time = {60: -100, 300: -100, 360: 300.5, 420: 421}
    announcer = announcer_of(
        [
            make_bucket_object(record_file_name(0, 0, time), b"", updated)
            for time, updated in updated_by_file_time.items()
        ]
    )

    def run_until(seconds):
        return announcer.announce_due(f"{tmp_path}/record", at(0), at(600), at(seconds))

    with pytest.raises(Crash), crash_after(n_writes):
        run_until(60)
    run_until(130)
    assert collect_rows(run_until(600), "announced_at", "n_due") == [
        (0, 2),
        (120, 4),
        (360, 1),
    ]
    assert read_announcements(topic) == [
        (record_file_name(0, 0, 60), 0),
        (record_file_name(0, 0, 300), 120),
        (record_file_name(0, 0, 360), 360),
    ]
