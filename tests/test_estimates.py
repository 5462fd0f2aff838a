"""Check sketches, sampling and recurrences against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.analytics import replies, smoothing
from glucostride.sources.table import Table
from tests.building import (
    at,
    make_df,
    make_reading,
    recommendation_payload,
    collect_rows,
)


def test_stratified_sample_is_uniform_deterministic_and_keeps_all_rows_of_small_bands(
    spark,
):
    def make_message(message_id, level, text="made-up reply"):
        return message_id, at(message_id), recommendation_payload("a", 0, level, text)

    def sample(rows, seed=0):
        return replies.stratified_sample(
            make_df(spark, rows, schemas.MESSAGES), 200, seed
        )

    rows = [make_message(n, 100) for n in range(2_000)] + [
        make_message(n, 0) for n in range(2_000, 2_030)
    ]
    rows += [make_message(3_000, 200, ""), (3_001, at(0), None)]
    sample_df = sample(rows)
    assert collect_rows(
        sample_df.groupBy("band", "band_size").agg(F.count_distinct("message_id"))
    ) == [
        ("in_range", 2_000, 200),
        ("low", 30, 30),
    ]
    sampled_ids = collect_rows(sample_df.filter("band = 'in_range'"), "message_id")
    assert (
        max(
            abs(rank / 200 - message_id / 2_000)
            for rank, (message_id,) in enumerate(sampled_ids)
        )
        < 0.12
    )
    assert (
        collect_rows(sample(rows[::-1] + rows[:500]))
        == collect_rows(sample_df)
        != collect_rows(sample(rows, 1))
    )


def test_smoothing_preserves_state_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    levels = [float(n * 37 % 101) for n in range(60)]
    expected = [levels[0]]
    for level in levels[1:]:
        expected.append(0.3 * level + 0.7 * expected[-1])
    rows = [
        make_reading(account, n * 1_800, 0, level)
        for account in "ab"
        for n, level in enumerate(levels)
    ]
    smoothed = collect_rows(
        smoothing.smooth_levels(make_df(spark, rows)),
        "account",
        "run_position",
        "smoothed",
    )
    assert [value for *_, value in smoothed] == pytest.approx(expected * 2)
