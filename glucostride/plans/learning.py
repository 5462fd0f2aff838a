"""Machine learning jobs on the reading archive."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.learning import anomalies, day_shapes, outlook
from glucostride.learning.linear import LinearModel
from glucostride.plans.inputs import usable_readings
from glucostride.workspace import resolve_run_dir

TRAINING_CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)


def forecast_glucose_30m(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a 30-minute glucose forecast model on data before `cut`; score the rest."""
    readings = usable_readings(spark, data_dir)
    model_path = resolve_run_dir(spark, model_dir)
    outlook.train_forecast(readings, cut).save(spark, model_path)
    scored = _score_since(
        cut, outlook.forecast, readings, LinearModel.load(spark, model_path)
    )
    return scored.dropna(subset="actual")


def predict_low_glucose(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a low-glucose risk model on data before `cut`; score the rest."""
    readings = usable_readings(spark, data_dir)
    model_path = resolve_run_dir(spark, model_dir)
    outlook.train_low_risk(readings, cut).save(spark, model_path)
    scored = _score_since(
        cut, outlook.low_risk, readings, LinearModel.load(spark, model_path)
    )
    return scored.dropna(subset="went_low")


def cluster_day_profiles(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster account-days by glucose profile, so advice can be tailored to each cluster."""
    return day_shapes.cluster_days(usable_readings(spark, data_dir), n_clusters)


def unusual_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account-day to detect faulty sensors and behavior changes."""
    return anomalies.score_daily_anomalies(usable_readings(spark, data_dir))


def _score_since(
    start: datetime,
    score: Callable[[DataFrame, LinearModel], DataFrame],
    readings: DataFrame,
    model: LinearModel,
) -> DataFrame:
    """Score the slots from `start` onward, limiting earlier input to the lookback period."""
    scoring_input = readings.filter(
        F.col("epoch_time") >= start.timestamp() - outlook.LOOK_BACK
    )
    return score(scoring_input, model).filter(F.col("slot_start") >= F.lit(start))
