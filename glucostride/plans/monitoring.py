"""Run the monitoring application on a recorded feed, with one or all of its outputs enabled.

Readings too late for a window go to `<work_dir>/feed/late`, with a reason. The jobs `drain` by
default: the feed is treated as complete, all windows close, and new input for the same `work_dir`
is an error. With `drain=False`, the latest windows stay open for the next run.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.analytics.balance import reconcile_steps
from glucostride.jobs.recommendation_table import RecommendationTable
from glucostride.models.flaky import flaky_model
from glucostride.models.hosted import configured_model
from glucostride.models.text import RuleModel, TextModel
from glucostride.operators import parsing
from glucostride.operators.joins import union_all
from glucostride.plans.inputs import BUCKET, FOLDER
from glucostride.schemas import RECOMMENDATION_FIELDS, STEP_FIELDS
from glucostride.sources.datasets import (
    announcement_topic,
    object_store,
    read_table,
    stream_table,
)
from glucostride.sources.topics import FolderTopic, Topic
from glucostride.streaming.feed import DEFAULT_OUT_OF_ORDER_SECONDS
from glucostride.streaming.monitor import Monitor
from glucostride.streaming.runtime import Run, await_all
from glucostride.streaming.windows import from_messages
from glucostride.workspace import resolve_run_dir

_DEFAULT_PAUSE_AT = datetime(2025, 3, 9, tzinfo=UTC)


def publish_step_counts(
    spark: SparkSession,
    data_dir: str,
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish each account's steps per closed 10-minute window and return the topic's messages."""
    run_dir = resolve_run_dir(spark, work_dir)
    topic = FolderTopic(spark, f"{run_dir}/step_topic")
    _build_monitor(
        spark, data_dir, run_dir, step_topic=topic, disorder=disorder
    ).catch_up(drain)
    return _read_published_steps(topic)


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = RuleModel(),
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish a model reply for every closed 5-minute window and return the topic's messages."""
    monitor = _build_recommender(
        spark, data_dir, work_dir, model=model, disorder=disorder
    )
    monitor.catch_up(drain)
    return _read_published_recommendations(monitor.recommendation_topic)


def hosted_model_recommendations(
    spark: SparkSession, data_dir: str, drain: bool = True, work_dir: str | None = None
) -> DataFrame:
    """Publish recommendations from the hosted model and return each reply with its status.

    If the session has no model URL configured, requests are built but answered in-process, and the
    `model` column is 'dry-run'.
    """
    model = configured_model(spark)
    monitor = _build_recommender(spark, data_dir, work_dir, model=model)
    monitor.catch_up(drain)
    return monitor.replies.read().withColumn("model", F.lit(model.name))


def recommend_within_service_limits(
    spark: SparkSession,
    data_dir: str,
    max_calls: int = 4,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish recommendations while simulating credential expiry and failed service calls.

    The hosted model's client calls an in-process fake, with at most `max_calls` concurrent requests
    across the job. Returns each published reply with its attempt count.
    """
    model = flaky_model(max_calls)
    monitor = _build_recommender(
        spark, data_dir, work_dir, model=model, unknown_level_as_zero=False
    )
    monitor.catch_up(drain)
    return monitor.replies.read().drop("status")


def upsert_recommendation_table(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = RuleModel(),
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed's recommendations into a copy of the stored table and return the result."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = RecommendationTable(spark, f"{run_dir}/recommendations")
    table.seed(read_table(spark, data_dir, "stored_recommendations"))
    _build_monitor(spark, data_dir, run_dir, table=table, model=model).catch_up(drain)
    return table.read().select(
        "account",
        "window_end",
        "total_steps",
        "avg_glucose",
        "recommendation",
        "origin",
    )


def run_monitoring_app(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = RuleModel(),
    pause_at: datetime = _DEFAULT_PAUSE_AT,
    drain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay the feed through the full application and return the messages from both topics.

    The application processes the announcements before `pause_at` and stops with its open windows
    checkpointed. A second run resumes from that checkpoint.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    step_topic = FolderTopic(spark, f"{run_dir}/step_topic")
    table = RecommendationTable(spark, f"{run_dir}/recommendations")
    monitor = _build_recommender(
        spark, data_dir, run_dir, step_topic=step_topic, table=table, model=model
    )
    _run_with_restart(monitor, data_dir, pause_at, drain)
    topic_dfs = {
        "steps": _read_published_steps(step_topic),
        "recommendations": _read_published_recommendations(
            monitor.recommendation_topic
        ),
    }
    messages = union_all(
        [df.withColumn("topic", F.lit(name)) for name, df in topic_dfs.items()]
    )
    return messages.select(
        "topic", "account", "window_end", "total_steps", "avg_glucose"
    )


def balance_step_feed(
    spark: SparkSession,
    data_dir: str,
    bucket: str = BUCKET,
    folder: str = FOLDER,
    pause_at: datetime = _DEFAULT_PAUSE_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish step counts across two runs and reconcile them against the bucket.

    Per account and window, every stored step must be classified as published, late-only or
    unannounced. The job fails if the totals don't reconcile.
    """
    run_dir = resolve_run_dir(spark, work_dir)
    topic = FolderTopic(spark, f"{run_dir}/step_topic")
    monitor = _build_monitor(spark, data_dir, run_dir, step_topic=topic)
    _run_with_restart(monitor, data_dir, pause_at, drain=True)
    return reconcile_steps(
        monitor.store,
        bucket,
        folder,
        announcements=read_table(spark, data_dir, "announcements"),
        published=_read_published_steps(topic),
        late=monitor.feed.late.read(),
    )


def _build_monitor(spark: SparkSession, data_dir: str, work: str, **options) -> Monitor:
    subscription = announcement_topic(spark, data_dir)
    store = object_store(spark, data_dir)
    return Monitor(spark, subscription, store, work, **options)


def _build_recommender(
    spark: SparkSession, data_dir: str, work_dir: str | None, **options
) -> Monitor:
    run_dir = resolve_run_dir(spark, work_dir)
    topic = FolderTopic(spark, f"{run_dir}/recommendation_topic")
    return _build_monitor(
        spark, data_dir, run_dir, recommendation_topic=topic, **options
    )


def _run_with_restart(
    monitor: Monitor, data_dir: str, pause_at: datetime, drain: bool
) -> None:
    """Run the monitor on the announcements before `pause_at`, then restart it on the rest."""
    spark, run_dir = monitor.spark, monitor.work_dir
    subscription = FolderTopic(spark, f"{run_dir}/subscription", at_once=True)
    is_early = F.col("publish_time") < F.lit(pause_at)
    for name, predicate, is_last in (
        ("early", is_early, False),
        ("rest", ~is_early, True),
    ):
        announcements = stream_table(spark, data_dir, "announcements").filter(predicate)
        await_all(
            Run(f"{run_dir}/instalments/{name}").start(
                announcements, subscription.publish
            )
        )
        replace(monitor, subscription=subscription).catch_up(drain and is_last)


def _read_published_steps(topic: Topic) -> DataFrame:
    return from_messages(parsing.parse_step_messages(topic.read()), STEP_FIELDS)


def _read_published_recommendations(topic: Topic) -> DataFrame:
    return from_messages(
        parsing.parse_recommendation_messages(topic.read()), RECOMMENDATION_FIELDS
    )
