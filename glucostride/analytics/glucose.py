"""Per-account glucose time series, resampled to 5-minute slots to normalize the reporting rate."""

from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import (
    HIGH,
    LOW,
    VERY_HIGH,
    VERY_LOW,
    alert_band,
    round_mean,
)
from glucostride.operators.groups import exact_percentiles
from glucostride.operators.readings import glucose_slots, aggregate_slots
from glucostride.operators.timelines import (
    at_offset,
    timeline_window,
    find_consecutive_runs,
    with_neighbours,
)

PROFILE_PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}

# Thresholds for a rise or fall, and for a fast one, in mg/dL of change over `TREND_SECONDS`.
TREND_SECONDS = 900
TREND_CHANGE = 15
FAST_TREND_CHANGE = 30

_BANDS = ("low", "normal", "high")
_SLOT_MINUTES = epoch.SLOT // epoch.MINUTE


def compute_time_in_range(readings: DataFrame) -> DataFrame:
    """Compute each account's monitored minutes in each of the five glucose ranges."""
    level = F.col("level")
    ranges = {
        "monitored_minutes": F.lit(True),
        "very_low_minutes": level < VERY_LOW,
        "low_minutes": (level >= VERY_LOW) & (level < LOW),
        "in_range_minutes": level.between(LOW, HIGH),
        "high_minutes": (level > HIGH) & (level <= VERY_HIGH),
        "very_high_minutes": level > VERY_HIGH,
    }
    minutes = [
        (F.count_if(cond) * _SLOT_MINUTES).alias(name) for name, cond in ranges.items()
    ]
    return (
        glucose_slots(readings, settle=True)
        .groupBy("account")
        .agg(*minutes)
        .withColumn(
            "in_range_share", F.col("in_range_minutes") / F.col("monitored_minutes")
        )
    )


def detect_episodes(
    readings: DataFrame, min_slots: int = 3, lookback: int = epoch.HOUR
) -> DataFrame:
    """Find runs of consecutive low or high slots, with steps in the prior `lookback` seconds."""
    steps_before = F.sum("steps").over(timeline_window().rangeBetween(-lookback, -1))
    extreme = F.when(F.col("kind") == "low", F.min("level")).otherwise(F.max("level"))
    out_of_range = (
        with_neighbours(
            aggregate_slots(readings), {"steps_before": steps_before}, lookback
        )
        .withColumn("level", round_mean(F.col("level")))
        .withColumn("kind", alert_band(F.col("level")))
        .filter(F.col("kind") != "normal")
    )
    aggs = extreme.alias("level"), F.min_by("steps_before", "first_time").alias(
        "steps_before"
    )
    return (
        find_consecutive_runs(out_of_range, ["account", "kind"], *aggs)
        .filter(F.col("n_slots") >= min_slots)
        .select(
            "account",
            F.col("start").alias("episode_start"),
            F.col("end").alias("episode_end"),
            "kind",
            "n_slots",
            F.col("level").alias("extreme_level"),
            F.zeroifnull("steps_before").alias("steps_before"),
        )
    )


def compute_trends(readings: DataFrame) -> DataFrame:
    """Classify each slot's glucose trend relative to the slot exactly 15 minutes earlier."""
    change = F.col("change")
    trend = (
        F.when(change.isNull(), "unknown")
        .when(change > FAST_TREND_CHANGE, "rising_fast")
        .when(change > TREND_CHANGE, "rising")
        .when(change < -FAST_TREND_CHANGE, "falling_fast")
        .when(change < -TREND_CHANGE, "falling")
        .otherwise("steady")
    )
    lag_cols = {"earlier_level": at_offset("level", -TREND_SECONDS)}
    return (
        with_neighbours(glucose_slots(readings, settle=True), lag_cols, TREND_SECONDS)
        .withColumn("change", round_mean(F.col("level") - F.col("earlier_level")))
        .withColumn("slot_start", F.timestamp_seconds("slot"))
        .select("account", "slot_start", "level", "earlier_level", trend.alias("trend"))
    )


def interpolate_gaps(readings: DataFrame, max_gap_seconds: int = 1_800) -> DataFrame:
    """Return all slots, interpolating linearly between starts at most `max_gap_seconds` apart."""
    level = F.col("level")
    next_level = F.col("next_level")
    gap_seconds = F.col("distance")
    offset = F.col("offset")
    last_offset = F.when(
        gap_seconds <= max_gap_seconds, gap_seconds - epoch.SLOT
    ).otherwise(0)
    interpolated = level + (next_level - level) * (offset / gap_seconds)
    lead_cols = {
        "distance": F.lead("slot").over(timeline_window()) - F.col("slot"),
        "next_level": F.lead("level").over(timeline_window()),
    }
    return (
        with_neighbours(glucose_slots(readings), lead_cols, max_gap_seconds)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_offset, F.lit(epoch.SLOT)))
        )
        .select(
            "account",
            F.timestamp_seconds(F.col("slot") + offset).alias("slot_start"),
            F.when(offset > 0, interpolated).otherwise(level).alias("level"),
            (offset > 0).alias("filled"),
        )
    )


def compute_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Compute exact glucose percentiles per account and UTC hour of day, across all days."""
    time = F.col("epoch_time")
    group_cols = ["account", "hour_of_day"]
    levels = readings.filter(F.col("glucose_level").isNotNull()).withColumn(
        "hour_of_day", (epoch.second_of_day(time) / epoch.HOUR).cast("int")
    )
    n_days = F.count_distinct(epoch.utc_day(time)).alias("n_days")
    profiles = exact_percentiles(
        levels, group_cols, "glucose_level", PROFILE_PERCENTILES, n_days
    )
    return profiles.withColumnRenamed("count", "n_levels")


def compute_band_steady_states(readings: DataFrame) -> DataFrame:
    """Compute each account's stationary distribution over bands from its observed transitions.

    Add-one (Laplace) smoothing of the transition counts makes the distribution unique. It has a
    closed form (the Markov chain tree theorem): a band's weight is the total weight of the spanning
    trees directed into it from the other two bands.
    """
    lead_cols = {"next_level": at_offset("level", epoch.SLOT)}
    transitions = (
        with_neighbours(glucose_slots(readings, settle=True), lead_cols, epoch.SLOT)
        .filter(F.col("next_level").isNotNull())
        .withColumns(
            {
                "start": alert_band(F.col("level")),
                "end": alert_band(F.col("next_level")),
            }
        )
    )
    counts = transitions.groupBy("account").agg(
        *(
            F.count_if((F.col("start") == start) & (F.col("end") == end)).alias(
                f"{start}_{end}"
            )
            for start, end in product(_BANDS, repeat=2)
        )
    )

    def count_transitions(start: str) -> Column:
        return sum(F.col(f"{start}_{end}") for end in _BANDS)

    transition_probs = {
        (start, end): (F.col(f"{start}_{end}") + 1)
        / (count_transitions(start) + len(_BANDS))
        for start, end in permutations(_BANDS, 2)
    }

    def compute_weight(band: str) -> Column:
        other_a, other_b = (name for name in _BANDS if name != band)
        return (
            transition_probs[other_a, band] * transition_probs[other_b, band]
            + transition_probs[other_a, other_b] * transition_probs[other_b, band]
            + transition_probs[other_b, other_a] * transition_probs[other_a, band]
        )

    band_structs = [
        F.struct(
            F.lit(band).alias("band"),
            count_transitions(band).alias("n_moves"),
            (F.col(band) / sum(map(F.col, _BANDS))).alias("long_run_share"),
        )
        for band in _BANDS
    ]
    weighted = counts.withColumns({band: compute_weight(band) for band in _BANDS})
    return weighted.select("account", F.inline(F.array(*band_structs)))
