"""Publish announcements to the input topic when record files are ready."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.operators import manifest
from glucostride.sources.batch_log import BatchLog
from glucostride.sources.folders import Folder
from glucostride.sources.object_stores import ObjectStore
from glucostride.sources.topics import Topic

_ANNOUNCED_SCHEMA = (
    "bucket_name string, folder_name string, file_name string, account_id string, "
    "announced_at timestamp, n_due bigint"
)
_FILE_KEY = ["bucket_name", "folder_name", "file_name"]


@dataclass(frozen=True)
class Announcer:
    """Announces a folder's record files using one metadata-only scan for all shards."""

    store: ObjectStore
    topic: Topic
    bucket: str
    folder: str
    n_shards: int

    def announce_fresh(self, now: datetime) -> None:
        """Announce every file that is fresh at `now`, whether or not it was announced before."""
        idempotency_key = (
            f"{self.bucket}/{self.folder}/{self.n_shards}/{now.timestamp()}"
        )
        messages = manifest.build_announcements(
            manifest.filter_fresh_at(self._files(), now)
        )
        self.topic.publish(
            messages, uuid.uuid5(uuid.NAMESPACE_URL, idempotency_key).hex
        )

    def announce_due(
        self,
        log_dir: str,
        schedule_start: datetime,
        schedule_end: datetime,
        now: datetime,
    ) -> DataFrame:
        """Process a per-minute schedule up to `now`, announcing each file once.

        Files are added to a write-ahead log before publishing, so a run also publishes batches that
        an earlier run logged but didn't send. Missed minutes are backfilled. Returns the full log.
        """
        scheduled_df = manifest.filter_due_between(
            self._files(), schedule_start, schedule_end
        )
        log = BatchLog(
            scheduled_df.sparkSession, f"{log_dir}/announced", _ANNOUNCED_SCHEMA
        )
        sent_markers = Folder(scheduled_df.sparkSession, f"{log_dir}/sent")

        due_df = scheduled_df.filter(F.col("announced_at") <= F.lit(now))
        # Files announced before this cutoff were already stale when the schedule started.
        cutoff = schedule_start - timedelta(seconds=epoch.MAX_LEAD_SECONDS)
        announced_df = log.read().filter(F.col("announced_at") >= F.lit(cutoff))
        log.append(due_df.join(announced_df, _FILE_KEY, "left_anti"), uuid.uuid4().hex)
        for batch_id in set(log.batches()) - set(sent_markers.names()):
            self.topic.publish(
                manifest.build_announcements(log.read(batch_id)), batch_id
            )
            (sent_markers / batch_id).create()
        return log.read()

    def _files(self) -> DataFrame:
        files = manifest.record_files(
            self.store.listing(self.bucket, self.folder), self.folder
        )
        return manifest.filter_by_shards(files, self.n_shards)
