"""Batch jobs for the text model: prompts, inference on the archive and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.analytics.replies import estimate_call_volume
from glucostride.functions import prompts
from glucostride.jobs.recommendation_table import RecommendationTable, republish
from glucostride.models.text import EchoModel, RuleModel, TextModel
from glucostride.operators.recommending import (
    build_reply_cache,
    with_cached_replies,
    with_replies,
)
from glucostride.operators.windows import SUMMARY_WINDOWS, build_summaries
from glucostride.plans.inputs import usable_readings
from glucostride.sources.datasets import read_table
from glucostride.sources.table import Table
from glucostride.sources.topics import open_topic
from glucostride.workspace import resolve_run_dir

_SUMMARY_COLUMNS = ("account", "window_end", "total_steps", "avg_glucose")


def model_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for every account and window, for review or batch submission."""
    prompt_data = prompts.format_prompt_data(
        F.col("total_steps"), F.col("avg_glucose"), SUMMARY_WINDOWS.steps_length
    )
    return (
        _load_summaries(spark, data_dir)
        .select("account", "window_end", prompt_data.alias("prompt_data"))
        .withColumn("prompt", prompts.build_prompt(F.col("prompt_data")))
    )


def model_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required model quota: calls per hour, peak volume and distinct inputs."""
    return estimate_call_volume(_load_summaries(spark, data_dir))


def recommend_archive(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = RuleModel(strict=True),
    work_dir: str | None = None,
) -> DataFrame:
    """Call the model for every archived window and store the replies, including failures."""
    table = Table(spark, f"{resolve_run_dir(spark, work_dir)}/replies")
    replies = with_replies(_load_summaries(spark, data_dir), model)
    return table.replace(replies).read().drop("n_attempts")


def recommend_with_reply_cache(
    spark: SparkSession, data_dir: str, model: TextModel = EchoModel()
) -> DataFrame:
    """Return a reply for every archived window, reusing stored ones keyed by steps and glucose."""
    reply_cache = build_reply_cache(_read_stored_recommendations(spark, data_dir))
    return with_cached_replies(
        _load_summaries(spark, data_dir), reply_cache, model
    ).select(
        "account",
        "window_end",
        "total_steps",
        "whole_glucose",
        "source",
        "recommendation",
    )


def compact_recommendation_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the appended recommendations, keeping only the latest version of each window."""
    run_dir = resolve_run_dir(spark, work_dir)
    table = RecommendationTable(spark, f"{run_dir}/recommendations")
    table.compact(
        Table(spark, f"{run_dir}/quarantine"),
        _read_stored_recommendations(spark, data_dir),
    )
    return table.read().select(
        *_SUMMARY_COLUMNS, "recommendation", "written_at", "n_versions"
    )


def retry_empty_recommendations(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = RuleModel(),
    work_dir: str | None = None,
) -> DataFrame:
    """Retry missing replies in a copy of the stored table, reporting each result in `outcome`."""
    table = RecommendationTable(
        spark, f"{resolve_run_dir(spark, work_dir)}/recommendations"
    )
    table.seed(_read_stored_recommendations(spark, data_dir)).retry_empty(model)
    outcome = F.when(F.col("origin") == "stored", "kept").otherwise(F.col("origin"))
    return table.read().select(
        *_SUMMARY_COLUMNS, "recommendation", outcome.alias("outcome")
    )


def republish_stored_recommendations(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Republish the stored recommendations to a topic to bootstrap a consumer."""
    return republish(
        _read_stored_recommendations(spark, data_dir),
        open_topic(spark, resolve_run_dir(spark, topic)),
    )


def _load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_summaries(usable_readings(spark, data_dir)).select(*_SUMMARY_COLUMNS)


def _read_stored_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_recommendations")
