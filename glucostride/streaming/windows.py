"""Watermarked window aggregations that emit each window once and then evict it from state.

All are plain append-mode aggregations over a `Feed.stream`. Partial aggregation runs before the
shuffle, so a hot account needs only one state row per open window, like any other account.

During a replay, the watermark jumps forward and finalizes many windows at once. A `bundle_size`
above 1 lets that many adjacent windows share a state row and be evicted together.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import alert_band, round_mean
from glucostride.operators.bundles import BundledWindow, Bundles, WindowAggregates
from glucostride.operators.windows import (
    STEP_WINDOWS,
    SUMMARY_WINDOWS,
    Windows,
    sum_measures,
    with_summary,
)
from glucostride.streaming.feed import with_expiry_time

# Grace period in seconds, for jobs that accept late readings.
ALLOWED_LATENESS = 300


def summarize_closed_windows(
    readings: DataFrame,
    windows: Windows = SUMMARY_WINDOWS,
    lateness: int = 0,
    bundle_size: int = 1,
) -> DataFrame:
    """Emit one summary per account and window once the watermark closes the window.

    A reading is included if its `clock` and its `received_at` (if not null) are before the window
    end plus `lateness`. This depends only on the row itself, so results are unaffected by
    micro-batch sizes and restarts.
    """

    def build_aggregates(window: BundledWindow) -> list[Column]:
        return sum_measures(windows, window, _is_on_time(window.end, lateness))

    bundles = Bundles(windows.period, windows.span, bundle_size)
    return _summarize(
        _aggregate_closed_windows(readings, lateness, bundles, build_aggregates)
    )


def late_reason(arrival_time: Column, periods: Iterable[int], lateness: int) -> Column:
    """Return why a feed reading misses its earliest window across `periods`, or null if on time.

    The reason is 'late' if its own `arrival_time` misses the deadline, or else 'window_closed' if
    it was delivered so far out of order that the feed's clock had already passed the window.
    """
    window_ends = [epoch.window_end(F.col("epoch_time"), period) for period in periods]
    earliest_end = F.array_min(F.array(window_ends).cast("array<bigint>"))
    is_closed = epoch.is_late(F.col("clock"), earliest_end, lateness)
    return F.when(epoch.is_late(arrival_time, earliest_end, lateness), "late").when(
        is_closed, "window_closed"
    )


def glucose_alerts(
    readings: DataFrame,
    windows: Windows = SUMMARY_WINDOWS,
    lateness: int = ALLOWED_LATENESS,
    bundle_size: int = 1,
) -> DataFrame:
    """Emit an alert whenever an account's mean glucose transitions to 'low' or 'high'.

    Each window also computes the previous window's mean, using that window's lateness deadline.
    Transitions can then be detected within one group, so no state has to outlive a window.
    """
    period = windows.period
    length = windows.glucose_length

    def mean_glucose(window: BundledWindow) -> Column:
        is_included = window.in_last(length) & _is_on_time(window.end, lateness)
        return F.avg(F.when(is_included, F.col("glucose_level")))

    def build_aggregates(window: BundledWindow) -> list[Column]:
        previous_window = BundledWindow(window.offset + period)
        return [
            mean_glucose(window).alias("avg_glucose"),
            mean_glucose(previous_window).alias("previous"),
        ]

    bundles = Bundles(period, length + period, bundle_size)
    means = _aggregate_closed_windows(readings, lateness, bundles, build_aggregates)
    states = means.select(
        "account",
        "window_end",
        alert_band(round_mean(F.col("avg_glucose"))).alias("state"),
        F.ifnull(alert_band(round_mean(F.col("previous"))), F.lit("unknown")).alias(
            "previous_state"
        ),
        "avg_glucose",
    )
    state = F.col("state")
    return states.filter(state.isin("low", "high") & (state != F.col("previous_state")))


def late_readings(readings: DataFrame) -> DataFrame:
    """Return readings that missed their 5-minute window, annotated with longer windows missed."""
    event_time = F.col("epoch_time")
    arrival_time = F.col("received_at")
    period = SUMMARY_WINDOWS.period
    window_end = epoch.window_end(event_time, period)
    missed_flags = [
        epoch.is_late(arrival_time, window_end + offset).cast("int")
        for offset in range(0, SUMMARY_WINDOWS.span, period)
    ]
    return readings.filter(epoch.is_late(arrival_time, window_end)).select(
        "account",
        "epoch_time",
        "steps_count",
        "received_at",
        (F.unix_seconds(arrival_time) - window_end).alias("late_seconds"),
        epoch.is_late(
            arrival_time, epoch.window_end(event_time, STEP_WINDOWS.period)
        ).alias("missed_10m"),
        sum(missed_flags).alias("missed_15m"),
    )


def to_messages(summaries: DataFrame, payload: Column) -> DataFrame:
    """Build one message per window, keyed by account and timestamped at window end where supported."""
    return summaries.select(
        F.col("window_end").alias("publish_time"),
        payload.alias("payload"),
        F.col("account").alias("key"),
        "window_end",
    )


def from_messages(decoded: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select the decoded `fields`, window end and payload from messages built by `to_messages`."""
    account_col, *value_cols = fields
    return decoded.select(account_col, "window_end", *value_cols, "payload")


def _is_on_time(window_end: Column, lateness: int) -> Column:
    return ~epoch.is_late(F.col("landed_at"), window_end, lateness)


def _aggregate_closed_windows(
    readings: DataFrame, lateness: int, bundles: Bundles, aggregates: WindowAggregates
) -> DataFrame:
    """Emit each bundle's windows once the watermark is `lateness` seconds past the bundle end."""
    bundle_end = F.col("bundle_end")
    landed = readings.withColumn("landed_at", F.greatest("received_at", "clock"))
    on_time = bundles.assign(landed).filter(_is_on_time(bundle_end, lateness))
    watermarked = with_expiry_time(
        on_time, "closes_at", F.timestamp_seconds(bundle_end + lateness)
    )
    return bundles.aggregate(watermarked, aggregates, "closes_at")


def _summarize(measures: DataFrame) -> DataFrame:
    summaries = with_summary(measures)
    return summaries.select(
        "account", "window_end", "total_steps", "avg_glucose", "n_levels"
    )
