"""Predict each account's glucose level and risk of low glucose over a 30-minute horizon.

Both models use point-in-time features, built only from what the account had reported by the end of
each 5-minute slot. Historical predictions therefore match what could have been predicted at the time.
"""

import math
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import LOW, round_mean
from glucostride.learning.linear import LinearModel, fit_least_squares, fit_logistic
from glucostride.operators.readings import aggregate_slots, nullify_error_codes
from glucostride.operators.timelines import at_offset, timeline_window, with_neighbours

# Prediction horizon and feature lookback, in seconds.
HORIZON = 1_800
LOOK_BACK = epoch.DAY

# Lags (in slots) for glucose and step features, and daily frequencies for meal seasonality.
_LAGS = (1, 3, 6, 12)
_CYCLES_PER_DAY = (1, 4)

# Glucose is scaled to tens of mg/dL, and steps to a fraction of the plausible maximum per slot.
_LEVEL_UNIT = 10
_MAX_SLOT_STEPS = 1_000

# Untrained fallback: the odds of low glucose are 1 at the threshold and fall as the margin grows.
_DEFAULT_RISK_MODEL = LinearModel(weights={"log_margin": -3.0})


def train_forecast(readings: DataFrame, cutoff: datetime) -> LinearModel:
    """Train a model of the 30-minute glucose change on readings before `cutoff`."""
    examples = _get_training_slots(readings, cutoff).withColumn(
        "label", F.col("actual") - F.col("level")
    )
    return fit_least_squares(examples, list(_feature_columns())) or LinearModel()


def forecast(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Return each slot's `predicted` level 30 minutes ahead, and the `actual` level if available."""
    predicted = (F.col("level") + model.score()).alias("predicted")
    return _build_slot_features(readings).select(
        "account", "slot_start", "level", "actual", predicted
    )


def train_low_risk(readings: DataFrame, cutoff: datetime) -> LinearModel:
    """Train a classifier for low glucose within 30 minutes on readings before `cutoff`."""
    examples = _exclude_low_slots(
        _get_training_slots(readings, cutoff)
    ).withColumnRenamed("went_low", "label")
    return fit_logistic(examples, list(_feature_columns())) or _DEFAULT_RISK_MODEL


def low_risk(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Return the 30-minute low-glucose `risk` and observed outcome for slots that aren't already low."""
    return _exclude_low_slots(_build_slot_features(readings)).select(
        "account", "slot_start", "level", "went_low", model.chance().alias("risk")
    )


def _get_training_slots(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return features and outcomes for slots whose prediction horizon ends by `cutoff`."""
    cutoff_epoch = cutoff.timestamp()
    slots = _build_slot_features(readings.filter(F.col("epoch_time") < cutoff_epoch))
    return slots.filter(F.col("slot") + HORIZON + epoch.SLOT <= cutoff_epoch)


def _exclude_low_slots(slots: DataFrame) -> DataFrame:
    return slots.withColumn("level", round_mean(F.col("level"))).filter(
        F.col("level") >= LOW
    )


def _build_slot_features(readings: DataFrame) -> DataFrame:
    """Build features and outcomes for slots with a glucose level. Unknown outcomes are null."""
    pace = F.least(F.greatest(F.col("steps") / _MAX_SLOT_STEPS, F.lit(0.0)), F.lit(1.0))
    min_future_level = F.min("level").over(
        timeline_window().rangeBetween(epoch.SLOT, HORIZON)
    )
    outcomes = {
        "actual": at_offset("level", HORIZON),
        "went_low": round_mean(min_future_level) < LOW,
    }
    slots = aggregate_slots(nullify_error_codes(readings)).withColumn("pace", pace)
    return (
        with_neighbours(slots, _feature_columns() | outcomes, LOOK_BACK)
        .filter(F.col("level").isNotNull())
        .withColumn("slot_start", F.timestamp_seconds("slot"))
    )


@cache
def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. Features with insufficient history default to 0."""
    level, slot = F.col("level"), F.col("slot")

    def lagged_value(name: str, lag: int) -> Column:
        """Return the value `lag` rows back, or null if gaps make it over `2 * lag` slots old."""
        is_recent = (
            slot - F.lag(slot, lag).over(timeline_window()) <= 2 * lag * epoch.SLOT
        )
        return F.when(is_recent, F.lag(name, lag).over(timeline_window()))

    def rolling_total(aggregate: Column) -> Column:
        """Aggregate over the lookback by subtracting running totals; Spark recomputes sliding frames per row."""
        to_end, to_start = (
            timeline_window().rangeBetween(Window.unboundedPreceding, -s)
            for s in (0, LOOK_BACK)
        )
        return aggregate.over(to_end) - F.zeroifnull(aggregate.over(to_start))

    rolling_mean = F.try_divide(
        rolling_total(F.sum(level)), rolling_total(F.count(level))
    )
    angle = epoch.second_of_day(slot) * (2 * math.pi / epoch.DAY)
    margin = (level - LOW) / _LEVEL_UNIT
    features = {
        "margin": margin,
        "log_margin": F.log1p(F.greatest(margin, F.lit(0.0))),
        "above_usual": (level - rolling_mean) / _LEVEL_UNIT,
        **{
            f"rise_{lag}": (level - lagged_value("level", lag)) / _LEVEL_UNIT
            for lag in _LAGS
        },
        "pace_0": F.col("pace"),
        **{f"pace_{lag}": lagged_value("pace", lag) for lag in _LAGS},
        **{f"sine_{cycles}": F.sin(angle * cycles) for cycles in _CYCLES_PER_DAY},
        **{f"cosine_{cycles}": F.cos(angle * cycles) for cycles in _CYCLES_PER_DAY},
    }
    return {name: F.zeroifnull(feature) for name, feature in features.items()}
