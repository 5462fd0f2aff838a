"""Tests for streaming window finalization and late data. Each step restarts the query."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.operators.parsing import READING_COLUMNS
from glucostride.plans import catalog
from glucostride.plans.inputs import reading_feed, replayed_readings, usable_readings
from glucostride.streaming import matching
from glucostride.streaming.feed import (
    FeedEndedError,
    arrival_time_clock,
    with_expiry_time,
)
from glucostride.streaming.runtime import Run, append_available_now, await_all
from glucostride.streaming.windows import summarize_closed_windows
from tests.building import (
    MIDNIGHT,
    append_rows,
    at,
    make_df,
    make_reading,
    collect_rows,
)
from tests.comparing import assert_matches_sql_definition
from tests.odd_tables import odd_tables

JOBS = catalog.jobs()
YEAR = 365 * 86_400


def split_by_arrival(rows, position):
    """Split rows into three consecutive batches by the arrival time at index `position`."""
    boundaries = [at(-YEAR), at(-300), at(900), at(YEAR)]
    return [
        [row for row in rows if start <= row[position] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]


def append_sample_in_parts(data_root, data_dir, table_name, arrival_column, n_parts):
    """Append a sample table one part at a time, yielding whether each part is the last."""
    table = pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet").sort_by(
        arrival_column
    )
    table_dir = data_dir / f"{table_name}.parquet"
    part_size = -(-len(table) // n_parts)
    table_dir.mkdir()
    for part in range(n_parts):
        pq.write_table(
            table.slice(part * part_size, part_size), table_dir / f"{part}.parquet"
        )
        yield part == n_parts - 1


def read_late_rows(spark, tmp_path, feed_name="feed"):
    return spark.read.parquet(f"{tmp_path}/work/{feed_name}/late")


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that reads the test's data directory and reuses one work directory."""
    return lambda job, **kwargs: JOBS[job](
        spark, str(tmp_path), work_dir=f"{tmp_path}/work", **kwargs
    )


def test_windows_close_only_when_arrival_time_watermark_passes(spark, tmp_path):
    feed = reading_feed(
        spark, tmp_path, arrival_time_clock("received_at", 0), F.col("received_at"), 60
    )

    def process_batch(*rows):
        feed.append(make_df(spark, list(rows)), f"batch-{abs(hash(rows))}")
        readings_df = feed.stream(*READING_COLUMNS, "received_at")
        closed_windows_df = append_available_now(
            summarize_closed_windows(readings_df, lateness=60), tmp_path
        )
        feed.retire()
        assert feed.n_open_folders() == 1
        return collect_rows(closed_windows_df, "window_end", "total_steps")

    future_dated_reading = make_reading("b", YEAR, 7, received=20)
    assert process_batch(make_reading("a", 10, 1), future_dated_reading) == []
    assert process_batch(make_reading("a", 20, 2, received=359.9)) == []
    assert process_batch(make_reading("a", 30, 4, received=360)) == [(300, 3)]
    feed.advance(MIDNIGHT + 660)
    assert process_batch() == [(300, 3), (600, 0)]
    feed.close()
    assert process_batch()[2:] == [
        (900, 0),
        (YEAR + 300, 7),
        (YEAR + 600, 0),
        (YEAR + 900, 0),
    ]
    assert collect_rows(feed.late.read(), "steps_count", "reason") == [(4, "late")]
    assert feed.read().count() == 4
    with pytest.raises(FeedEndedError):
        process_batch(make_reading("a", 40, 8))


def test_stream_without_watermark_fails_before_starting(spark):
    with pytest.raises(RuntimeError, match="isn't marked"):
        with_expiry_time(
            make_df(spark, [], "clock timestamp"), "closes_at", F.col("clock")
        )


def test_out_of_order_reading_is_recorded_as_late_and_counted_in_open_windows(
    spark, tmp_path, run
):
    append_rows(tmp_path, readings=[make_reading("b", 419)])
    run("stream_summary_with_lateness", lateness=0, drain=False)
    append_rows(tmp_path, readings=[make_reading("a", 299, 50, 80.0)])
    closed_windows_df = run("stream_summary_with_lateness", lateness=0).filter(
        "account = 'a'"
    )
    assert collect_rows(closed_windows_df, "window_end", "avg_glucose") == [
        (600, 80),
        (900, 80),
    ]
    assert collect_rows(read_late_rows(spark, tmp_path), "steps_count", "reason") == [
        (50, "window_closed")
    ]


@pytest.mark.parametrize(
    "job", ["stream_summary_with_lateness", "stream_glucose_alerts"]
)
def test_incremental_windows_match_sql(odd_dir, tmp_path, run, job):
    row_counts = []
    for rows in split_by_arrival(odd_tables()["readings"], position=4):
        append_rows(tmp_path, readings=rows)
        row_counts.append(run(job, drain=False).count())
    assert_matches_sql_definition(run(job), job, odd_dir)
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2]


def test_incremental_step_counts_match_sql_and_input_after_drain_raises(
    data_root, tmp_path, run
):
    sample_dir = data_root / "sf0.01"
    (tmp_path / "bucket_objects.parquet").symlink_to(
        sample_dir / "bucket_objects.parquet"
    )
    for is_last in append_sample_in_parts(
        data_root, tmp_path, "announcements", "publish_time", 2
    ):
        published_df = run("publish_step_counts", drain=is_last)
    assert_matches_sql_definition(published_df, "publish_step_counts", sample_dir)
    redelivered_announcements = pq.read_table(sample_dir / "announcements.parquet")
    pq.write_table(
        redelivered_announcements, tmp_path / "announcements.parquet" / "again.parquet"
    )
    with pytest.raises(StreamingQueryException, match="was drained"):
        run("publish_step_counts")


def test_window_state_is_bounded_by_batch_size(spark, configure, tmp_path):
    rocksdb_prefix = "spark.sql.streaming.stateStore.rocksdb"
    configure(
        {
            settings.BATCH_BYTES: 8_000,
            f"{rocksdb_prefix}.trackTotalNumberOfRows": "true",
        }
    )
    data_dir = append_rows(
        tmp_path, readings=[make_reading("a", n * 300) for n in range(1_200)][::-1]
    )
    feed = reading_feed(
        spark, tmp_path, arrival_time_clock("received_at"), F.col("received_at"), 0
    )
    output_counts = []
    with replayed_readings(spark, data_dir, feed, drain=True) as readings_df:
        closed_windows_df = summarize_closed_windows(readings_df)
        query = Run.within(tmp_path).start(
            closed_windows_df, lambda df, _: output_counts.append(df.count())
        )
        await_all(query)
    state_sizes = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert (
        sum(output_counts) == 1_202
        and len(state_sizes) > 3
        and 0 < max(state_sizes) < 1_202 / 2
    )


def test_incremental_topic_join_matches_sql(spark, odd_dir, tmp_path, run):
    job = "stream_match_output_topics"
    table_names = ("step_messages", "recommendation_messages")
    steps, replies = (
        split_by_arrival(odd_tables()[name], position=1) for name in table_names
    )
    # The recommendation topic lags behind the step topic, as it does when the model is slow.
    append_rows(
        tmp_path, step_messages=steps[0] + steps[1], recommendation_messages=replies[0]
    )
    assert not run(job, drain=False).isEmpty()
    redelivered = steps[2] + steps[0]
    append_rows(
        tmp_path,
        step_messages=redelivered,
        recommendation_messages=replies[1] + replies[2],
    )
    assert_matches_sql_definition(run(job), job, odd_dir)
    assert set(collect_rows(read_late_rows(spark, tmp_path, "steps"), "reason")) == {
        ("out_of_order",)
    }


def test_topic_join_spreads_hot_account_across_partitions(spark, configure, tmp_path):
    configure({settings.GROUP_ROWS: 250})
    feeds = matching.message_feeds(spark, tmp_path)
    rows = [(n, at(n), "00") for n in range(150)]
    for feed in feeds:
        schema = "message_id bigint, publish_time timestamp, account string"
        feed.append(make_df(spark, rows, schema), "only")
        feed.close()
    pairs_df = matching.match_topics(*feeds, matching.find_hot_accounts(*feeds))
    result_df = append_available_now(
        pairs_df.withColumn("task", F.spark_partition_id()), tmp_path
    )
    partition_sizes = [size for _, size in result_df.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes) == 150 * 150
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    ("delay", "first_windows"),
    [
        (0, [(300, 3, 15), (600, 0, 15), (900, 4, 227.8)]),
        (300, [(300, 3, 15), (600, 7, 274.75), (900, 4, 227.8)]),
        (600, [(300, 103, 343), (600, 7, 274.75), (900, 4, 227.8)]),
    ],
)
def test_event_time_watermark_excludes_late_readings_only_from_closed_windows(
    tmp_path, run, delay, first_windows
):
    batches = [
        [(1, 1, 10.0), (4, 2, 20.0), (13, 4, 40.0)],
        [(3, 100, 999.0), (9, 7, 70.0), (60, 1, 1.0)],
    ]
    for batch in batches:
        rows = [
            make_reading(account, minute * 60, *values)
            for minute, *values in batch
            for account in "abc"
        ]
        # A device clock that is a year ahead must not close any account's windows.
        append_rows(tmp_path, readings=[*rows, make_reading("wrong", YEAR, received=0)])
        closed_windows_df = run(
            "stream_summary_by_event_progress", delay=delay, min_batches=1, drain=False
        )
    assert collect_rows(
        closed_windows_df.filter("account = 'a'"),
        "window_end",
        "total_steps",
        "avg_glucose",
    ) == [
        *first_windows,
        (1200, 0, 55),
        (1500, 0, 40),
    ]


def test_event_time_summary_counts_each_sample_reading_or_records_it_as_late(
    spark, data_root, tmp_path, run
):
    for is_last in append_sample_in_parts(
        data_root, tmp_path, "readings", "received_at", 4
    ):
        closed_windows_df = run(
            "stream_summary_by_event_progress", min_batches=1, drain=is_last
        )
    readings_df = usable_readings(spark, tmp_path)
    late_df = read_late_rows(spark, tmp_path)
    window_end = F.timestamp_seconds((F.floor(F.col("epoch_time") / 300) + 1) * 300)
    on_time_groups = readings_df.exceptAll(
        late_df.select(*readings_df.columns)
    ).groupBy("account", window_end)
    expected_df = on_time_groups.agg(F.sum("steps_count").alias("steps")).filter(
        "steps <> 0"
    )
    assert collect_rows(
        closed_windows_df.filter("total_steps <> 0").drop("avg_glucose")
    ) == collect_rows(expected_df)
    # Device clocks can be 3 minutes ahead, so only readings over 2 minutes late can miss the 5-minute watermark.
    delays_df = late_df.select(F.unix_seconds("received_at") - F.col("epoch_time"))
    assert min(delays_df.collect())[0] > 120
