"""Sliding window aggregation that bundles several adjacent windows into one row.

Spark's built-in sliding window duplicates a reading for each window containing it and keeps one row
per window. Here a reading is duplicated only once per bundle of adjacent windows, and the bundle's
row holds separate aggregates for each window. This leaves several times fewer rows to hash, shuffle
and keep as streaming state. With a bundle size of one, the two approaches are equivalent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch

# Above this many windows, the cost of wider rows roughly cancels the savings from fewer rows.
BUNDLE_SIZE = 6


@dataclass(frozen=True)
class BundledWindow:
    """A window that ends `offset` seconds before the end of a row's bundle."""

    offset: int

    @property
    def end(self) -> Column:
        """The window's end in epoch seconds."""
        return F.col("bundle_end") - self.offset

    def in_last(self, seconds: int) -> Column:
        """Check whether the reading falls in the last `seconds` before the window's end."""
        return F.col("seconds_left").between(self.offset + 1, self.offset + seconds)


WindowAggregates = Callable[[BundledWindow], Sequence[Column]]


@dataclass(frozen=True)
class Bundles:
    """Windows of `span` seconds that slide every `period` seconds, in bundles of `size`."""

    period: int
    span: int
    size: int = BUNDLE_SIZE

    def assign(self, readings: DataFrame) -> DataFrame:
        """Explode each reading into one row per bundle it falls in, adding `bundle_end`."""
        event_time = F.floor("epoch_time")
        bundle_seconds = self.period * self.size
        first = epoch.window_end(event_time, bundle_seconds)
        last = epoch.ceil_to(
            epoch.floor_to(event_time + self.span, self.period), bundle_seconds
        )
        bundle_ends = F.sequence(first, F.greatest(first, last), F.lit(bundle_seconds))
        assigned = readings.withColumn("bundle_end", F.explode(bundle_ends))
        return assigned.withColumn("seconds_left", F.col("bundle_end") - event_time)

    def aggregate(
        self, assigned: DataFrame, agg_fn: WindowAggregates, *extra_keys: str
    ) -> DataFrame:
        """Aggregate to one row per account and bundled window, with its `end` and `window_end`.

        Each aggregate runs over the whole bundle and must filter to its window with `in_last`.
        Empty windows are included. `extra_keys` lists additional grouping columns.
        """
        windows = (BundledWindow(n * self.period) for n in range(self.size))
        window_aggs = [
            F.struct(window.end.alias("end"), *agg_fn(window)) for window in windows
        ]
        return (
            assigned.groupBy("account", "bundle_end", *extra_keys)
            .agg(F.array(window_aggs).alias("windows"))
            .select("account", F.inline("windows"))
            .withColumn("window_end", F.timestamp_seconds("end"))
        )
