"""Per-account glucose and activity reports for device wearers and their advisers."""

from pyspark.sql import DataFrame, SparkSession

from glucostride.analytics import activity, baseline, glucose, smoothing
from glucostride.plans.inputs import usable_readings


def daily_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily steps, peak 10 minutes, wear time, and glucose level and spread per account."""
    return activity.build_daily_reports(usable_readings(spark, data_dir))


def time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's minutes below, within and above the target glucose range."""
    return glucose.compute_time_in_range(usable_readings(spark, data_dir))


def glucose_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low or high glucose episodes of at least 15 minutes, with the prior hour's steps."""
    return glucose.detect_episodes(usable_readings(spark, data_dir))


def glucose_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each 5-minute glucose level with a trend arrow based on its 15-minute change."""
    return glucose.compute_trends(usable_readings(spark, data_dir))


def fill_glucose_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample glucose to 5-minute intervals, interpolating gaps shorter than 30 minutes."""
    return glucose.interpolate_gaps(usable_readings(spark, data_dir))


def smooth_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to glucose, resetting after gaps longer than 30 minutes."""
    return smoothing.smooth_levels(usable_readings(spark, data_dir))


def glucose_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact glucose percentiles per account and hour of day."""
    return glucose.compute_hourly_profiles(usable_readings(spark, data_dir))


def robust_glucose_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline glucose and spread per account, excluding outliers such as error codes."""
    return baseline.compute_robust_baselines(usable_readings(spark, data_dir))


def glucose_band_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's steady-state distribution over low, normal and high glucose bands."""
    return glucose.compute_band_steady_states(usable_readings(spark, data_dir))


def walk_glucose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect walks of at least 10 minutes, with the mean glucose before and after each."""
    return activity.detect_walks(usable_readings(spark, data_dir))


def steps_glucose_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each account's steps with its glucose at lags of 0 to 60 minutes."""
    return activity.compute_lag_correlations(usable_readings(spark, data_dir))


def fit_step_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's 30-minute glucose change per 1,000 steps."""
    return activity.fit_step_regressions(usable_readings(spark, data_dir))
