"""The recommendation table and its maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import finite_or_null, is_blank
from glucostride.functions.payloads import build_recommendation_payload
from glucostride.models.text import TextModel
from glucostride.operators.joins import join_to
from glucostride.operators.recommending import with_replies
from glucostride.sources.table import Table, partition_by_hour
from glucostride.sources.topics import Topic
from glucostride.workspace import materialize

KEY = ["account", "window_end"]

_VALUE_COLUMNS = ["total_steps", "avg_glucose", "recommendation"]


class RecommendationTable:
    """A plain Parquet table keyed by account and window end, partitioned by window day and hour.

    `origin` records the source of a row's response: 'stored' if it predates this table, 'new' from
    the feed, or 'filled', 'refused' or 'failed' after a retry. `n_versions` counts the rows that
    compaction has merged into it.
    """

    def __init__(self, spark: SparkSession, path: str):
        hour_partition = partition_by_hour(F.unix_seconds("window_end"))
        self._table = Table(spark, path, by_day=True, within_day=hour_partition)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def seed(self, stored_df: DataFrame) -> "RecommendationTable":
        """Create the table from `stored_df`, if it doesn't already exist."""
        if not self.exists():
            self._table.replace(_to_table_rows(stored_df, "stored"))
        return self

    def upsert(self, recommendations: DataFrame) -> None:
        """Insert rows, replacing all existing rows with the same account and window."""
        timestamped_df = recommendations.withColumn("written_at", F.current_timestamp())
        self._table.upsert(_to_table_rows(timestamped_df, "new"), KEY)

    def retry_empty(self, model: TextModel) -> None:
        """Retry the model for blank recommendations, rewriting only their hourly partitions."""
        df = self.read()
        is_empty = is_blank(F.col("recommendation"))
        pending_df = df.filter(is_empty).drop("recommendation")
        origin = F.when(F.col("status") == "ok", "filled").otherwise(F.col("status"))
        retried_df = with_replies(pending_df, model, level=F.col("avg_glucose"))
        # An upsert replaces every row of a window, so its other versions are written back too.
        other_versions = join_to(
            df.filter(~is_empty), pending_df.select(*KEY).distinct(), KEY, "left_semi"
        )
        changes_df = retried_df.withColumn("origin", origin).select(*df.columns)
        self._table.upsert(materialize(changes_df.unionByName(other_versions)), KEY)

    def compact(self, quarantine: Table, stored_df: DataFrame | None = None) -> None:
        """Rewrite the table with the latest version per key, reading from `stored_df` if given.

        Rows without an account are moved to `quarantine` first.
        """
        df = self.read() if stored_df is None else _to_table_rows(stored_df, "stored")
        rejected_df = df.filter(F.col("account").isNull()).withColumn(
            "reason", F.lit("bad_account")
        )
        quarantine.upsert(rejected_df, ["window_end", "written_at"])
        latest_df = (
            df.filter(F.col("account").isNotNull())
            .groupBy(*KEY, "day")
            .agg(
                F.max(F.struct("written_at", *_VALUE_COLUMNS, "origin")).alias(
                    "latest"
                ),
                F.sum("n_versions").alias("n_versions"),
            )
        )
        self._table.replace(latest_df.select(*KEY, "latest.*", "n_versions", "day"))


def republish(
    stored_df: DataFrame, topic: Topic, batch_id: str | None = None
) -> DataFrame:
    """Republish the stored rows that have an account, and return them with their payloads.

    Missing values default to 0 or an empty string, so that every message has all four fields.
    """
    filled_df = stored_df.filter(F.col("account").isNotNull()).select(
        *KEY,
        F.zeroifnull("total_steps").alias("total_steps"),
        F.coalesce(finite_or_null(F.col("avg_glucose")), F.lit(0.0)).alias(
            "avg_glucose"
        ),
        F.coalesce("recommendation", F.lit("")).alias("recommendation"),
    )
    messages = filled_df.withColumn("payload", build_recommendation_payload())
    metadata_columns = {"publish_time": F.col("window_end"), "key": F.col("account")}
    topic.publish(messages.withColumns(metadata_columns), batch_id)
    return messages


def _to_table_rows(recommendations: DataFrame, origin: str) -> DataFrame:
    return recommendations.select(
        *KEY,
        *_VALUE_COLUMNS,
        "written_at",
        F.lit(origin).alias("origin"),
        F.lit(1).cast("bigint").alias("n_versions"),
        epoch.utc_day(F.unix_seconds("window_end")).alias("day"),
    )
