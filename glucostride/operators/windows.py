"""Event-time window aggregations per account: step totals, mean glucose and combined summaries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.bundles import BundledWindow, Bundles
from glucostride.operators.readings import aggregate_slots


@dataclass(frozen=True)
class Windows:
    """Window settings in seconds: the slide interval (`period`) and a lookback for each measure."""

    period: int
    steps_length: int
    glucose_length: int

    def __post_init__(self):
        if min(self.period, self.steps_length, self.glucose_length) <= 0:
            raise ValueError(f"the period and both lengths must be positive: {self}")

    @property
    def span(self) -> int:
        """The longest lookback in seconds. Any reading within it produces an output row."""
        return max(self.steps_length, self.glucose_length)


# Window sizes in seconds for the model input and the step topic, respectively.
SUMMARY_WINDOWS = Windows(period=300, steps_length=300, glucose_length=900)
STEP_WINDOWS = Windows(period=600, steps_length=600, glucose_length=600)


def step_totals(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Return the step total and reading count per account and tumbling window."""
    return aggregate_slots(readings, window_seconds).select(
        "account",
        F.timestamp_seconds("slot").alias("window_start"),
        F.timestamp_seconds(F.col("slot") + window_seconds).alias("window_end"),
        F.zeroifnull("steps").alias("total_steps"),
        "n_readings",
    )


def level_measures(counted: Column) -> list[Column]:
    """Build glucose sum and count aggregates over readings that match the `counted` predicate."""
    level = F.when(counted, F.col("glucose_level"))
    return [F.sum(level).alias("level_sum"), F.count(level).alias("n_levels")]


def sum_measures(
    windows: Windows, window: BundledWindow, counted: Column | None = None
) -> list[Column]:
    """Build aggregates that sum each measure over its lookback, optionally filtered by `counted`.

    Both measures share the window end, so a single aggregation aligns them without a join.
    """
    filter_by_length = {
        length: (
            window.in_last(length)
            if counted is None
            else window.in_last(length) & counted
        )
        for length in {windows.steps_length, windows.glucose_length}
    }
    return [
        F.sum(
            F.when(filter_by_length[windows.steps_length], F.col("steps_count"))
        ).alias("steps"),
        *level_measures(filter_by_length[windows.glucose_length]),
        F.count_if(filter_by_length[windows.span]).alias("n_readings"),
    ]


def mean_level() -> Column:
    """Compute mean glucose from the aggregated sum and count, or null if there are no levels."""
    return F.try_divide("level_sum", "n_levels")


def with_summary(measures: DataFrame) -> DataFrame:
    """Drop empty windows and add `total_steps` and `avg_glucose`, each defaulting to 0."""
    return measures.filter(F.col("n_readings") > 0).withColumns(
        {
            "total_steps": F.zeroifnull("steps"),
            "avg_glucose": F.zeroifnull(mean_level()),
        }
    )


def build_summaries(
    readings: DataFrame, windows: Windows = SUMMARY_WINDOWS
) -> DataFrame:
    """Build the model input: recent step totals and mean glucose per account and period."""
    return with_summary(_sliding_measures(readings, windows)).select(
        "account",
        _window_start(windows.period),
        "window_end",
        "total_steps",
        "avg_glucose",
        "n_readings",
    )


def sliding_glucose(
    readings: DataFrame, length: int, period: int, keep_unmeasured: bool = False
) -> DataFrame:
    """Compute each account's mean glucose over the last `length` seconds, every `period` seconds.

    With `keep_unmeasured`, windows whose readings have no glucose level are kept with a null mean.
    """

    def build_aggregates(window: BundledWindow) -> list[Column]:
        in_window = window.in_last(length)
        return [*level_measures(in_window), F.count_if(in_window).alias("n_readings")]

    bundles = Bundles(period, length)
    included_readings = (
        readings
        if keep_unmeasured
        else readings.filter(F.col("glucose_level").isNotNull())
    )
    sums = bundles.aggregate(bundles.assign(included_readings), build_aggregates)
    return sums.filter(F.col("n_readings") > 0).select(
        "account",
        _window_start(length),
        "window_end",
        mean_level().alias("avg_glucose"),
        "n_levels",
    )


def align_measures(
    readings: DataFrame, windows: Windows = SUMMARY_WINDOWS
) -> DataFrame:
    """Like `build_summaries`, but missing measures stay null and `sides` says which are present."""
    has_steps = F.col("steps").isNotNull()
    has_glucose = F.col("n_levels") > 0
    sides = (
        F.when(~has_glucose, "steps_only")
        .when(~has_steps, "glucose_only")
        .otherwise("both")
    )
    return (
        _sliding_measures(readings, windows)
        .filter(has_steps | has_glucose)
        .select(
            "account",
            _window_start(windows.period),
            "window_end",
            F.col("steps").alias("total_steps"),
            mean_level().alias("avg_glucose"),
            sides.alias("sides"),
        )
    )


def rewindow(results: DataFrame, window_seconds: int) -> DataFrame:
    """Assign each row to the tumbling window containing the last instant of its current window."""
    end = epoch.ceil_to(F.unix_seconds("window_end"), window_seconds)
    return results.withColumns(
        {
            "window_start": F.timestamp_seconds(end - window_seconds),
            "window_end": F.timestamp_seconds(end),
        }
    )


def cogroup(
    steps: DataFrame,
    glucose: DataFrame,
    window_seconds: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Merge step totals and glucose means that were windowed separately, or stored earlier.

    Both inputs are reassigned to tumbling windows, where totals are summed and means averaged.
    A missing measure defaults to 0.

    Partial aggregation barely reduces windowed rows and would just buffer them all. They are
    therefore repartitioned first into `n_partitions` (default: the session's shuffle partitions).
    """
    combined = steps.unionByName(glucose, allowMissingColumns=True)
    n_partitions = n_partitions or settings.shuffle_partitions(combined.sparkSession)
    return (
        rewindow(combined, window_seconds)
        .repartition(n_partitions, "account", "window_end")
        .groupBy("account", "window_start", "window_end")
        .agg(
            total("total_steps").alias("total_steps"),
            F.zeroifnull(F.avg("avg_glucose")).alias("avg_glucose"),
        )
    )


def _sliding_measures(readings: DataFrame, windows: Windows) -> DataFrame:
    """Sum measures per sliding window, using map-side aggregation to avoid hot-account skew."""
    bundles = Bundles(windows.period, windows.span)
    return bundles.aggregate(bundles.assign(readings), partial(sum_measures, windows))


def _window_start(length: int) -> Column:
    return F.timestamp_seconds(F.col("end") - length).alias("window_start")
