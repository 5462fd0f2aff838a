"""Spark k-means with multiple restarts to reduce sensitivity to initialisation."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from glucostride.workspace import cached


def fit_best_kmeans(vectors: DataFrame, kmeans: KMeans, n_starts: int) -> KMeansModel:
    """Fit k-means on `features` with several fixed seeds in parallel; return the lowest-cost model."""
    estimators = [kmeans.copy().setSeed(seed) for seed in range(n_starts)]
    # Each call copies Spark's local properties, and threads must not share a copy.
    fit_fns = [
        inheritable_thread_target(vectors.sparkSession)(estimator.fit)
        for estimator in estimators
    ]
    with cached(vectors.select("features")) as features, ThreadPoolExecutor(
        n_starts
    ) as pool:
        models = list(pool.map(lambda fit: fit(features), fit_fns))
    return min(models, key=lambda model: model.summary.trainingCost)
