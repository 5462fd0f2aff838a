"""Monitoring pipeline that ingests announced files and publishes step counts and recommendations."""

import time
from dataclasses import dataclass
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucostride import schemas
from glucostride.functions import epoch
from glucostride.functions.measures import round_mean
from glucostride.functions.payloads import (
    build_recommendation_payload,
    build_step_payload,
)
from glucostride.jobs.recommendation_table import RecommendationTable
from glucostride.models.text import RuleModel, TextModel
from glucostride.operators.parsing import READING_COLUMNS
from glucostride.operators.recommending import raise_on_failure, with_replies
from glucostride.operators.windows import STEP_WINDOWS, SUMMARY_WINDOWS, Windows
from glucostride.sources.batch_log import BatchLog, force_evaluation
from glucostride.sources.folders import Folder
from glucostride.sources.object_stores import ObjectStore
from glucostride.sources.topics import Topic
from glucostride.streaming.feed import (
    DEFAULT_OUT_OF_ORDER_SECONDS,
    Feed,
    arrival_time_clock,
)
from glucostride.streaming.ingestion import Landing, start_announced_ingestion
from glucostride.streaming.runtime import BatchWriter, Run, await_all, stop_all
from glucostride.streaming.windows import (
    to_messages,
    summarize_closed_windows,
    late_reason,
)


@dataclass(frozen=True)
class Monitor:
    """Streaming pipeline with one ingestion query and one downstream query per output.

    Each file is therefore fetched once per delivery, and a slow model blocks neither ingestion nor
    step counts. Outputs set to None are disabled. A reading is included in a window if it was
    announced before the window end plus `lateness` seconds, and delivered at most `disorder`
    seconds out of order. Other readings go to the side table `feed.late` with a reason. `work_dir`
    holds all the state needed to resume.

    A model call that exhausts its retries fails the run, and the next run retries that batch's
    windows. If `stop_on_model_failure` is False, it produces an empty recommendation instead.
    """

    spark: SparkSession
    subscription: Topic
    store: ObjectStore
    work_dir: str
    step_topic: Topic | None = None
    recommendation_topic: Topic | None = None
    table: RecommendationTable | None = None
    model: TextModel = RuleModel()
    stop_on_model_failure: bool = True
    unknown_level_as_zero: bool = True
    lateness: int = 0
    disorder: int = DEFAULT_OUT_OF_ORDER_SECONDS
    each_file_once: bool = False
    double_encode_steps: bool = True
    step_windows: Windows = STEP_WINDOWS
    summary_windows: Windows = SUMMARY_WINDOWS
    max_open_folders: int = 500

    @property
    def landing(self) -> Landing:
        """The landing zone for ingested readings and quarantined records."""
        return Landing(self.spark, self.work_dir, self.feed)

    @cached_property
    def feed(self) -> Feed:
        """The feed of ingested readings, whose clock drives the watermark for all outputs."""
        periods = [windows.period for windows, _ in self._outputs().values()]
        return Feed(
            self.spark,
            f"{self.work_dir}/feed",
            schemas.LANDED_READINGS,
            arrival_time_clock("publish_time", self.disorder),
            late_reason(F.col("publish_time"), periods, self.lateness),
        )

    @property
    def replies(self) -> BatchLog:
        """The log of the model's reply and its status for every closed window."""
        return BatchLog(self.spark, f"{self.work_dir}/replies", schemas.REPLIES)

    def catch_up(self, drain: bool = False) -> None:
        """Process all pending announcements, then stop.

        Open windows stay in the checkpoint for the next run. If `drain` is set, the feed is
        closed: open windows are published too, and any later reading is an error.
        """
        self._check_outputs()
        await_all(self._start_ingestion(interval=None))
        if drain:
            self.feed.close()
        await_all(*self._start_outputs(interval=None))
        if self._outputs() and self._started_outputs() == self._outputs().keys():
            self.feed.retire()

    def serve(self, interval: float, stop_event: Event | None = None) -> None:
        """Poll for input every `interval` seconds until `stop_event` is set or a query fails.

        While the feed is idle, wall-clock time advances the watermark. Whenever the feed grows by
        `max_open_folders`, the queries catch up and restart with those folders retired, to keep
        polling cost bounded. A batch interrupted by shutdown is retried on the next run.
        """
        self._check_outputs()
        stop_event = stop_event or Event()
        while self._serve_shift(interval, stop_event):
            self.catch_up()

    def _serve_shift(self, interval: float, stop_event: Event) -> bool:
        """Run the queries, returning True only if they stopped because the feed hit its folder limit."""
        folder_limit = self.feed.n_open_folders() + self.max_open_folders
        ingestion_query = self._start_ingestion(interval)
        queries = [ingestion_query]
        try:
            queries += self._start_outputs(interval)
            while not stop_event.wait(interval) and all(
                query.isActive for query in queries
            ):
                if self.feed.n_open_folders() >= folder_limit:
                    return True
                if _is_idle(ingestion_query):
                    idle_watermark = int(time.time() - 2 * interval) - self.disorder
                    self.feed.advance(idle_watermark - idle_watermark % epoch.MINUTE)
            await_all(*(query for query in queries if not query.isActive))
            return False
        finally:
            stop_all(*queries)

    def _outputs(self) -> dict[str, tuple[Windows, BatchWriter]]:
        outputs = {}
        if self.step_topic:
            outputs["steps"] = self.step_windows, self._publish_steps
        if self.recommendation_topic or self.table:
            outputs["recommendations"] = self.summary_windows, self._recommend
        return outputs

    def _started_outputs(self) -> set[str]:
        return set(Folder(self.spark, f"{self.work_dir}/checkpoints").names()) - {
            "ingestion"
        }

    def _check_outputs(self) -> None:
        new_outputs = self._outputs().keys() - self._started_outputs()
        if new_outputs and self.feed.has_retired_rows():
            raise ValueError(
                f"{sorted(new_outputs)} would miss earlier readings; use a new work folder"
            )

    def _start_ingestion(self, interval: float | None) -> StreamingQuery:
        return start_announced_ingestion(
            self.subscription.stream(),
            self.store,
            self.landing,
            self._run("ingestion", interval),
            self.each_file_once,
        )

    def _start_outputs(self, interval: float | None) -> list[StreamingQuery]:
        return [
            self._run(name, interval).start(self._closed(windows), write_batch)
            for name, (windows, write_batch) in self._outputs().items()
        ]

    def _run(self, name: str, interval: float | None) -> Run:
        return Run(f"{self.work_dir}/checkpoints/{name}", interval)

    def _closed(self, windows: Windows) -> DataFrame:
        feed_stream = self.feed.stream(*READING_COLUMNS, "publish_time")
        readings = feed_stream.withColumnRenamed("publish_time", "received_at")
        return summarize_closed_windows(readings, windows, self.lateness)

    def _publish_steps(self, closed_windows: DataFrame, batch_id: str) -> None:
        self.step_topic.publish(
            to_messages(closed_windows, build_step_payload(self.double_encode_steps)),
            batch_id,
        )

    def _recommend(self, closed_windows: DataFrame, batch_id: str) -> None:
        """Store model replies before publishing, so the topic, table and retries get the same text."""
        if self.replies.has(batch_id):
            force_evaluation(closed_windows)
        else:
            include_level = F.lit(self.unknown_level_as_zero) | (F.col("n_levels") > 0)
            level = F.when(include_level, round_mean(F.col("avg_glucose")))
            new_replies = with_replies(
                closed_windows, self.model, self.summary_windows.steps_length, level
            )
            if self.stop_on_model_failure:
                new_replies = raise_on_failure(new_replies)
            self.replies.append(new_replies, batch_id)
        replies = self.replies.read(batch_id)
        if replies.isEmpty():
            return
        if self.recommendation_topic:
            self.recommendation_topic.publish(
                to_messages(replies, build_recommendation_payload()), batch_id
            )
        if self.table:
            self.table.upsert(replies)


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query's latest trigger has finished and found no new data."""
    has_started = query.lastProgress is not None
    status = query.status
    return (
        has_started and not status["isTriggerActive"] and not status["isDataAvailable"]
    )
