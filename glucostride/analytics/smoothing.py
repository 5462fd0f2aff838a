"""Exponential smoothing of glucose, a recurrence that Spark's window functions can't express.

A slot's smoothed level is `share` times the previous smoothed level plus its own weighted level.
Likewise, its position in the run is `continues` (1 or 0) times the previous position, plus 1. These
linear recurrences can be composed before their initial value is known, so each time segment
(`stretch`) gets an independent prefix scan and the carry-in value is applied afterwards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.operators.readings import glucose_slots
from glucostride.operators.timelines import (
    time_bucket_seconds,
    timeline_window,
    with_neighbours,
)
from glucostride.workspace import materialize

# Maps each recurrence column to the column holding the coefficient of its previous value.
_FACTORS = {"smoothed": "share", "run_position": "continues"}
_SEGMENT_KEY = ["account", "stretch"]


def smooth_levels(
    readings: DataFrame, weight: float = 0.3, max_gap: int = 1_800
) -> DataFrame:
    """Compute the exponential moving average of slot levels with smoothing factor `weight`.

    A new run starts after a gap of more than `max_gap` seconds. Run length is unbounded.
    """
    within_max_gap = F.col("slot") - F.lag("slot").over(timeline_window()) <= max_gap
    decay = F.col("continues") * (1 - weight)
    slots = with_neighbours(
        glucose_slots(readings),
        {"continues": within_max_gap.eqNullSafe(True).cast("bigint")},
        max_gap,
    )
    recurrence_columns = {
        "share": decay,
        "smoothed": (1 - decay) * F.col("level"),
        "run_position": F.lit(1).cast("bigint"),
    }
    scanned_df = _prefix_scan(slots.withColumns(recurrence_columns), _SEGMENT_KEY)
    if _may_cross_segment_boundary(readings, max_gap):
        scanned_df = _propagate_across_segments(materialize(scanned_df))
    slot_start = F.timestamp_seconds("slot").alias("slot_start")
    return scanned_df.select("account", slot_start, "level", *_FACTORS)


def _may_cross_segment_boundary(readings: DataFrame, max_gap: int) -> bool:
    """Return whether any reading is close enough to its segment's end for its run to cross it."""
    epoch_time = F.col("epoch_time")
    segment_seconds = time_bucket_seconds(readings.sparkSession)
    return (
        readings.filter(
            epoch.floor_to(epoch_time + max_gap, segment_seconds) > epoch_time
        ).count()
        > 0
    )


def _propagate_across_segments(scanned_df: DataFrame) -> DataFrame:
    """Carry values into runs that span segments, using a scan over each segment's last slot."""
    segment_ends = scanned_df.groupBy(*_SEGMENT_KEY).agg(
        F.max("slot").alias("slot"),
        *(
            F.max_by(name, "slot").alias(name)
            for name in [*_FACTORS, *_FACTORS.values()]
        ),
    )
    account_window = Window.partitionBy("account").orderBy("slot")
    previous_values = F.lag(F.struct(*_FACTORS)).over(account_window).alias("before")
    adjusted_columns = {
        name: F.col(name) + F.col(factor) * F.zeroifnull(F.col("before")[name])
        for name, factor in _FACTORS.items()
    }
    carry_df = _prefix_scan(segment_ends, ["account"]).select(
        *_SEGMENT_KEY, previous_values
    )
    return scanned_df.join(carry_df, _SEGMENT_KEY).withColumns(adjusted_columns)


def _prefix_scan(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Express each row's recurrence in terms of the value preceding its group's first slot."""
    is_first = F.row_number().over(Window.partitionBy(*group_keys).orderBy("slot")) == 1
    sorted_df = df.withColumn("is_first", is_first).sortWithinPartitions(
        *group_keys, "slot"
    )
    return sorted_df.mapInArrow(_scan_sorted_batches, sorted_df.schema).drop("is_first")


def _scan_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted Arrow batches, carrying only the last row's state between batches."""
    carry = dict.fromkeys(_FACTORS, (1, 0))
    for batch in filter(len, batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        group_ids = np.cumsum(np.append(0, columns["is_first"]))
        for name, factor in _FACTORS.items():
            factors, terms = map(
                np.append, carry[name], (columns[factor], columns[name])
            )
            _scan_in_place(group_ids, factors, terms)
            carry[name] = factors[-1], terms[-1]
            columns |= {factor: factors[1:], name: terms[1:]}
        yield pa.record_batch(columns)


def _scan_in_place(
    group_ids: np.ndarray, factors: np.ndarray, terms: np.ndarray
) -> None:
    """Run an in-place prefix scan within each group, doubling the stride on every pass."""
    stride = 1
    while (
        mask := (group_ids[stride:] == group_ids[:-stride]) & (factors[stride:] != 0)
    ).any():
        terms[stride:] += np.where(mask, factors[stride:] * terms[:-stride], 0)
        factors[stride:] *= np.where(mask, factors[:-stride], 1)
        stride *= 2
