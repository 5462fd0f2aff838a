"""Step activity metrics and their relationship to glucose levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import HIGH, LOW, round_mean, total
from glucostride.operators.readings import (
    aggregate_slots,
    with_day,
    nullify_error_codes,
)
from glucostride.operators.timelines import (
    at_offset,
    timeline_window,
    find_consecutive_runs,
    with_neighbours,
)

LAGS = (0, 900, 1_800, 3_600)
MIN_PAIRS = 12

# A day is classified only if at least half of it was monitored; step totals set its activity level.
MIN_DAY_SLOTS = 144
MEDIUM_DAY_STEPS = 5_000
HIGH_DAY_STEPS = 10_000

_MIN_VARIATION = 1e-6


def build_daily_reports(readings: DataFrame) -> DataFrame:
    """Summarize steps, peak 10-minute window, wear time and glucose stats per account and day."""
    time = F.col("epoch_time")
    n_levels = F.col("n_levels")
    slot = epoch.floor_to(time, epoch.SLOT)
    window_stats = readings.groupBy(
        "account", epoch.floor_to(time, 2 * epoch.SLOT).alias("start")
    ).agg(
        total("steps_count").alias("steps"),
        (F.max(slot) - F.min(slot) + epoch.SLOT).alias("worn_seconds"),
        F.count("glucose_level").alias("n_levels"),
        F.avg("glucose_level").alias("mean"),
        F.var_pop("glucose_level").alias("variance"),
        F.min("glucose_level").alias("least"),
        F.max("glucose_level").alias("greatest"),
    )
    day_window = Window.partitionBy("account", "day")
    day_mean = F.try_divide(
        F.sum(n_levels * F.col("mean")).over(day_window),
        F.sum(n_levels).over(day_window),
    )
    # Law of total variance: daily variance is within-window plus between-window variance.
    sum_squares = F.sum(
        n_levels * (F.col("variance") + (F.col("mean") - F.col("day_mean")) ** 2)
    )
    sum_squares = F.when(F.min("least") < F.max("greatest"), sum_squares).otherwise(0.0)
    stddev = F.when(F.sum(n_levels) > 1, F.sqrt(sum_squares / (F.sum(n_levels) - 1)))
    best_start = F.min(F.when(F.col("steps") == F.col("best"), F.col("start")))
    return (
        window_stats.withColumn("day", epoch.utc_day(F.col("start")))
        .withColumns({"day_mean": day_mean, "best": F.max("steps").over(day_window)})
        .groupBy("account", "day")
        .agg(
            F.sum("steps").alias("total_steps"),
            F.max("steps").alias("best_10m_steps"),
            F.timestamp_seconds(best_start).alias("best_10m_start"),
            (F.sum("worn_seconds") / epoch.MINUTE).cast("bigint").alias("worn_minutes"),
            F.max("day_mean").alias("avg_glucose"),
            F.min("least").alias("min_glucose"),
            F.max("greatest").alias("max_glucose"),
            stddev.alias("sd_glucose"),
        )
    )


def get_top_accounts_by_steps(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` accounts by steps. Each task shuffles only its local top N."""
    totals = (
        with_day(readings.filter(F.col("steps_count").isNotNull()))
        .groupBy("day", "account")
        .agg(F.sum("steps_count").alias("total_steps"))
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("total_steps"), "account")
    ranked = totals.withColumn("place", F.row_number().over(rank_window))
    account_counts = totals.groupBy("day").agg(
        F.count("total_steps").alias("n_accounts")
    )
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(account_counts, "day")
        .select("day", "place", "account", "total_steps", "n_accounts")
    )


def detect_walks(
    readings: DataFrame,
    min_slot_steps: int = 300,
    min_slots: int = 2,
    seconds_before: int = 900,
    seconds_after: int = 1_800,
) -> DataFrame:
    """Find runs of consecutive active slots, with the mean glucose before and after each run."""

    def mean_between(start: int, end: int) -> Column:
        frame = timeline_window().rangeBetween(start, end - 1)
        return F.try_divide(
            F.sum("level_sum").over(frame), F.sum("n_levels").over(frame)
        )

    glucose_means = {
        "glucose_before": mean_between(-seconds_before, 0),
        "glucose_after": mean_between(epoch.SLOT, epoch.SLOT + seconds_after),
    }
    slots = with_neighbours(
        aggregate_slots(readings),
        glucose_means,
        max(seconds_before, seconds_after + epoch.SLOT),
    )
    runs = find_consecutive_runs(
        slots.filter(F.col("steps") >= min_slot_steps),
        ["account"],
        F.sum("steps").alias("steps"),
        F.min_by("glucose_before", "first_time").alias("glucose_before"),
        F.max_by("glucose_after", "last_time").alias("glucose_after"),
    )
    return runs.filter(F.col("n_slots") >= min_slots).select(
        "account",
        F.col("start").alias("walk_start"),
        F.col("end").alias("walk_end"),
        F.col("steps").alias("total_steps"),
        *glucose_means,
    )


def compute_lag_correlations(
    readings: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Correlate a slot's steps with the glucose level `lag` seconds later, per account and lag."""
    lead_levels = {
        f"level_{lag}": at_offset("level", lag) if lag else F.col("level")
        for lag in lags
    }
    lag_structs = [
        F.struct(F.lit(lag).alias("lag_seconds"), F.col(name).alias("level"))
        for lag, name in zip(lags, lead_levels)
    ]
    lagged = with_neighbours(
        aggregate_slots(readings), lead_levels, max(map(abs, lags))
    )
    pairs = lagged.select("account", "steps", F.inline(F.array(lag_structs)))

    def has_variation(name: str) -> Column:
        return F.max(name).cast("double") - F.min(name) >= _MIN_VARIATION

    # Compute Pearson's r explicitly, because Spark's corr() fails the job on a constant series.
    pearson = F.covar_pop("steps", "level") / (
        F.stddev_pop("steps") * F.stddev_pop("level")
    )
    pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return (
        pairs.dropna()
        .groupBy("account", "lag_seconds")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variation("steps") & has_variation("level"), pearson).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_pairs") >= MIN_PAIRS)
    )


def fit_step_regressions(readings: DataFrame, horizon: int = 1_800) -> DataFrame:
    """Fit a per-account OLS regression of glucose change over `horizon` seconds on slot steps."""
    change = {"change": at_offset("level", horizon) - F.col("level")}
    examples = with_neighbours(
        aggregate_slots(nullify_error_codes(readings)), change, horizon
    ).select("account", (F.zeroifnull("steps") / 1_000).alias("thousands"), "change")
    return (
        examples.dropna()
        .groupBy("account")
        .agg(
            F.count("*").alias("n_examples"),
            F.regr_intercept("change", "thousands").alias("intercept"),
            F.regr_slope("change", "thousands").alias("change_per_1000_steps"),
            (F.min("thousands") < F.max("thousands")).alias("varies"),
        )
        .filter((F.col("n_examples") >= MIN_PAIRS) & F.col("varies"))
        .drop("varies")
    )


def summarize_glucose_by_activity(readings: DataFrame) -> DataFrame:
    """Summarize glucose across accounts by daily activity level, weighting each day equally."""
    level, steps = F.col("level"), F.col("steps")
    daily_stats = (
        aggregate_slots(readings)
        .withColumn("level", round_mean(level))
        .groupBy("account", epoch.utc_day(F.col("slot")))
        .agg(
            F.count(level).alias("n_slots"),
            total(steps).alias("steps"),
            F.avg(level).alias("level"),
            F.avg(level.between(LOW, HIGH).cast("int")).alias("in_range"),
        )
    )
    activity = (
        F.when(steps < MEDIUM_DAY_STEPS, "low")
        .when(steps < HIGH_DAY_STEPS, "medium")
        .otherwise("high")
    )
    return (
        daily_stats.filter(F.col("n_slots") >= MIN_DAY_SLOTS)
        .groupBy(activity.alias("activity"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_distinct("account").alias("n_accounts"),
            F.avg(steps).alias("avg_steps"),
            F.avg(level).alias("avg_glucose"),
            F.avg("in_range").alias("avg_in_range"),
        )
    )
