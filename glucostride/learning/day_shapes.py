"""Cluster account-days by their glucose profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import in_sensor_range
from glucostride.learning.clustering import fit_best_kmeans
from glucostride.operators.readings import with_day
from glucostride.workspace import materialize

QUARTER_COLUMNS = ["mean_00", "mean_06", "mean_12", "mean_18"]

_N_STARTS = 5


def compute_quarter_means(readings: DataFrame) -> DataFrame:
    """Compute mean glucose per six-hour period for account-days with data in all four periods."""
    level = F.col("glucose_level")
    quarter = F.floor(
        epoch.second_of_day(F.col("epoch_time")) * len(QUARTER_COLUMNS) / epoch.DAY
    )
    means = [
        F.avg(F.when(quarter == n, level)).alias(name)
        for n, name in enumerate(QUARTER_COLUMNS)
    ]
    valid_readings = with_day(readings.filter(in_sensor_range(level)))
    return valid_readings.groupBy("account", "day").agg(*means).dropna()


def cluster_days(readings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster the output of `compute_quarter_means`, assigning `cluster_no` by ascending mean glucose."""
    profiles = materialize(compute_quarter_means(readings))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    vectors = VectorAssembler(
        inputCols=QUARTER_COLUMNS, outputCol="features"
    ).transform(profiles)
    # One initialisation step per cluster finds enough centroids even if each step only picks an outlier.
    kmeans = KMeans(k=n_clusters, initSteps=n_clusters, maxIter=100, tol=0.01)
    predictions = fit_best_kmeans(vectors, kmeans, _N_STARTS).transform(vectors)

    mean_profile_sum = F.avg(sum(map(F.col, QUARTER_COLUMNS))).alias("height")
    clusters = predictions.groupBy("prediction").agg(mean_profile_sum).collect()
    sorted_ids = [
        cluster.prediction for cluster in sorted(clusters, key=lambda row: row.height)
    ]
    cluster_no = F.array_position(F.lit(sorted_ids), F.col("prediction")) - 1
    return predictions.select(
        *profiles.columns, cluster_no.cast("int").alias("cluster_no")
    )
