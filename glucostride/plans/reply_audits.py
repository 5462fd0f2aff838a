"""Audits of the text model's published replies, for those responsible for its advice."""

from pyspark.sql import DataFrame, SparkSession

from glucostride.analytics import replies
from glucostride.learning.themes import cluster_reply_themes
from glucostride.sources.datasets import read_table


def recommendation_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-reply frequency and non-empty reply length per hour and glucose band."""
    return replies.audit_replies(_read_recommendation_messages(spark, data_dir))


def recommendation_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account step counts in the 30 minutes after a recommendation."""
    steps = read_table(spark, data_dir, "step_messages")
    return replies.compare_follow_up_steps(
        _read_recommendation_messages(spark, data_dir), steps
    )


def sample_recommendations_for_review(
    spark: SparkSession, data_dir: str, per_band: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of replies for manual review, equal-sized per band."""
    return replies.stratified_sample(
        _read_recommendation_messages(spark, data_dir), per_band, seed
    )


def recommendation_themes(
    spark: SparkSession, data_dir: str, n_themes: int = 8
) -> DataFrame:
    """Cluster replies into themes and report their frequency by glucose band and activity."""
    return cluster_reply_themes(
        _read_recommendation_messages(spark, data_dir), n_themes
    )


def _read_recommendation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_messages")
