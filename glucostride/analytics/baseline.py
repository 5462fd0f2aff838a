"""Per-account glucose baseline and standard deviation, estimated by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.operators.groups import split_by_size
from glucostride.operators.joins import join_to, union_all
from glucostride.workspace import materialize

MAX_PASSES = 10
MAX_DEVIATIONS = 3

# Prevents floating-point error from clipping a level that lies exactly on the threshold.
_TOLERANCE = 1e-6

_BASELINE_SCHEMA = "account string, n_levels bigint, n_kept bigint, n_rounds int, baseline double, spread double"


def compute_robust_baselines(readings: DataFrame) -> DataFrame:
    """Compute baselines by 3-sigma clipping until convergence, in at most ten passes.

    Accounts whose measured size fits in one task run all passes in that task. Larger accounts are
    first aggregated into distinct levels weighted by count. Any that are still too large stay
    distributed across the cluster, at the cost of one aggregation per pass.
    """
    levels = readings.select(
        "account", F.col("glucose_level").alias("level"), F.lit(1).alias("weight")
    ).dropna()
    small, oversized = split_by_size(levels, ["account"])
    if oversized is None:
        return _sigma_clip_local(small)
    weighted = materialize(
        oversized.groupBy("account", "level").agg(F.count("*").alias("weight"))
    )
    small_weighted, oversized = split_by_size(weighted, ["account"])
    result = _sigma_clip_local(small.unionByName(small_weighted))
    if oversized is None:
        return result
    return result.unionByName(
        _sigma_clip_distributed(oversized).select(*result.columns)
    )


def _sigma_clip_local(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("account").applyInArrow(_sigma_clip_group, _BASELINE_SCHEMA)


def _sigma_clip_group(rows: pa.Table) -> pa.Table:
    level = rows["level"].to_numpy()
    weight = rows["weight"].to_numpy().astype(np.int64)
    n_levels = weight.sum()
    for n_passes in range(MAX_PASSES + 1):
        # Shift by the first level so that constant input has a standard deviation of exactly zero.
        baseline = level[0] + (weight * (level - level[0])).sum() / weight.sum()
        deviation = np.abs(level - baseline)
        stddev = np.sqrt((weight * deviation**2).sum() / weight.sum())
        is_outlier = deviation > MAX_DEVIATIONS * stddev + _TOLERANCE
        if n_passes == MAX_PASSES or not is_outlier.any():
            break
        level = level[~is_outlier]
        weight = weight[~is_outlier]
    return pa.table(
        {
            "account": rows["account"][:1],
            "n_levels": [n_levels],
            "n_kept": [weight.sum()],
            "n_rounds": pa.array([n_passes], pa.int32()),
            "baseline": [baseline],
            "spread": [stddev],
        }
    )


def _sigma_clip_distributed(weighted: DataFrame) -> DataFrame:
    """Sigma-clip across tasks. Retained levels form a range, so a pass stores only its bounds."""
    level = F.col("level")
    weight = F.col("weight")
    baseline = F.col("baseline")
    stats = weighted.groupBy("account").agg(
        F.sum(weight).alias("n_levels"),
        (F.sum(weight * level) / F.sum(weight)).alias("baseline"),
        F.min(level).alias("least"),
        F.max(level).alias("greatest"),
    )
    # Compute moments around the previous mean to avoid catastrophic cancellation.
    shift = F.sum(weight * (level - baseline)) / F.sum(weight)
    variance = F.sum(weight * (level - baseline) ** 2) / F.sum(weight) - shift**2
    stddev = F.when(F.min(level) < F.max(level), F.sqrt(F.abs(variance))).otherwise(0.0)
    threshold = MAX_DEVIATIONS * F.col("spread") + _TOLERANCE
    lower = baseline - threshold
    upper = baseline + threshold
    has_outliers = (F.col("least") < lower) | (F.col("greatest") > upper)

    unconverged, results = materialize(stats), []
    for n_passes in range(MAX_PASSES + 1):
        with_bounds = join_to(weighted, unconverged, ["account"])
        stats = materialize(
            with_bounds.filter(level.between(F.col("least"), F.col("greatest")))
            .groupBy("account", "n_levels")
            .agg(
                F.sum(weight).alias("n_kept"),
                F.lit(n_passes).alias("n_rounds"),
                (F.first(baseline) + shift).alias("baseline"),
                stddev.alias("spread"),
                F.min(level).alias("least"),
                F.max(level).alias("greatest"),
            )
        )
        results.append(stats if n_passes == MAX_PASSES else stats.filter(~has_outliers))
        unconverged = stats.filter(has_outliers).withColumns(
            {
                "least": F.greatest("least", lower),
                "greatest": F.least("greatest", upper),
            }
        )
        if unconverged.isEmpty():
            break
    return union_all(results)
