"""Detect anomalies in each account's daily glucose and step patterns."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.operators.readings import aggregate_slots, nullify_error_codes
from glucostride.operators.timelines import at_offset, with_neighbours
from glucostride.workspace import materialize

FEATURES = ("level", "variability", "jitter", "missing_levels", "pace", "active_time")

# With six normally distributed features, 1 in 10,000 days exceeds this distance.
ANOMALY_THRESHOLD = 5.3

# A feature requires at least an hour of slots, and an account baseline at least two other days.
_MIN_SLOTS = 12
_MIN_OTHER_DAYS = 2
# Features are logarithms or proportions, so differences below this are negligible.
_MIN_SPREAD = 0.05
_N_FITS = 3


def score_daily_anomalies(readings: DataFrame) -> DataFrame:
    """Score each account-day against the population and against the account's own baseline.

    A large population distance indicates a faulty sensor, and a large habit distance a change in
    behaviour. Both are Mahalanobis distances, so rare combinations of typical values also score
    highly. `score` is the larger distance, and `main_trait` is the feature with the largest absolute
    z-score. Features with too few readings on a given day are imputed with the mean.
    """
    changes = {
        f"{feature}_change": _deviation_from_median(feature) for feature in FEATURES
    }
    daily_features = materialize(compute_daily_features(readings).withColumns(changes))
    population_distance, population_z_scores = _robust_mahalanobis_distance(
        daily_features, list(FEATURES)
    )
    habit_distance, habit_z_scores = _robust_mahalanobis_distance(
        daily_features, list(changes)
    )
    max_deviation = F.greatest(
        *(
            F.struct(F.abs(z_score).alias("size"), F.lit(feature).alias("trait"))
            for z_score, feature in zip(
                population_z_scores + habit_z_scores, FEATURES * 2
            )
        )
    )
    score = F.greatest("population_distance", "habit_distance")
    distances = {
        "population_distance": population_distance,
        "habit_distance": habit_distance,
    }
    return daily_features.withColumns(distances).select(
        "account",
        "day",
        "n_slots",
        *distances,
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("unusual"),
        F.when(score > 0, max_deviation["trait"]).alias("main_trait"),
    )


def compute_daily_features(readings: DataFrame) -> DataFrame:
    """Compute `FEATURES` per account and day, transformed to be roughly symmetric for typical days."""
    level, steps = F.col("level"), F.col("steps")
    feature_specs = {
        "level": (F.log(F.avg(level)), level),
        "variability": (F.log1p(F.stddev_pop(level)), level),
        "jitter": (F.log1p(F.avg("jump")), F.col("jump")),
        "missing_levels": (1 - F.sum("n_levels") / F.sum("n_readings"), F.col("slot")),
        "pace": (F.asinh(F.avg(steps)), steps),
        "active_time": (F.avg((steps > 0).cast("int")), steps),
    }
    feature_columns = [
        F.when(F.count(source_column) >= _MIN_SLOTS, value).alias(name)
        for name, (value, source_column) in feature_specs.items()
    ]
    jump = {"jump": F.abs(level - at_offset("level", -epoch.SLOT))}
    return (
        with_neighbours(
            aggregate_slots(nullify_error_codes(readings)), jump, epoch.SLOT
        )
        .groupBy("account", epoch.utc_day(F.col("slot")).alias("day"))
        .agg(F.count("*").alias("n_slots"), *feature_columns)
    )


def _deviation_from_median(feature: str) -> Column:
    """Return a daily feature's deviation from the account median, which is robust to outliers."""
    # Valid timestamps span 47,482 days, which bounds the size of each window partition.
    account_window = Window.partitionBy("account")
    has_baseline = F.count(feature).over(account_window) > _MIN_OTHER_DAYS
    return F.when(has_baseline, F.col(feature) - F.median(feature).over(account_window))


def _robust_mahalanobis_distance(
    df: DataFrame, columns: list[str]
) -> tuple[Column, list[Column]]:
    """Return expressions for a row's Mahalanobis distance and each column's z-score.

    The mean and covariance are refitted without the previous fit's outliers, so extreme anomalies
    don't mask smaller ones. Each fit runs one aggregation that returns a single row.
    """
    distance = F.lit(0.0)
    for _ in range(_N_FITS):
        means, covariance = _compute_mean_and_covariance(
            df.filter(distance <= ANOMALY_THRESHOLD), columns
        )
        centred = [
            F.zeroifnull(F.col(name) - mean) for name, mean in zip(columns, means)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
        whitened = [
            sum(value * weight for value, weight in zip(centred[: n + 1], weights))
            for n, weights in enumerate(whitening)
        ]
        distance = F.sqrt(sum(component**2 for component in whitened))
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    return distance, [value / stddev for value, stddev in zip(centred, stddevs)]


def _compute_mean_and_covariance(
    df: DataFrame, columns: list[str]
) -> tuple[list[float], np.ndarray]:
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, pair_covariances = df.agg(
        F.array([F.avg(name) for name in columns]),
        F.array([F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = pair_covariance or 0.0
    # Nulls are dropped pairwise, so the matrix may need correcting to be positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    covariance = (
        eigenvectors * (np.abs(eigenvalues) + _MIN_SPREAD**2)
    ) @ eigenvectors.T
    return [mean or 0.0 for mean in means], covariance
