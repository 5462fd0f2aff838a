import math
from collections import defaultdict
from random import Random
from statistics import fmean

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from glucostride.operators import windows
from glucostride.operators.bundles import Bundles
from glucostride.operators.readings import filter_unusable, filter_usable
from glucostride.operators.windows import Windows
from tests.building import MIDNIGHT, at, make_df, make_reading, collect_rows

SUMMARY_COLUMNS = ("account", "window_end", "total_steps", "avg_glucose")


@pytest.fixture(scope="module")
def random_readings():
    rng = Random(1)
    return [
        make_reading(
            rng.choice("aabc"),
            rng.randrange(36) * 300 + rng.choice([0, rng.uniform(0, 300)]),
            rng.randint(-5, 50),
            float(rng.randint(40, 300)),
        )
        for _ in range(120)
    ]


def test_idle_account_retains_mean_for_two_more_windows(spark):
    summaries_df = windows.build_summaries(
        make_df(spark, [make_reading("b", 120, 5, 50.0)])
    )
    assert collect_rows(summaries_df, *SUMMARY_COLUMNS) == [
        ("b", 300, 5, 50),
        ("b", 600, 0, 50),
        ("b", 900, 0, 50),
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    readings_df = make_df(
        spark,
        [
            make_reading("a", 299.999, 1),
            make_reading("a", 300, 2),
            make_reading("a", 600, 4),
        ],
    )
    columns = ("window_start", "window_end", "total_steps")
    assert collect_rows(windows.step_totals(readings_df, 300), *columns) == [
        (0, 300, 1),
        (300, 600, 2),
        (600, 900, 4),
    ]
    assert collect_rows(windows.step_totals(readings_df, 600), *columns) == [
        (0, 600, 3),
        (600, 1200, 4),
    ]


def test_sliding_mean_is_weighted_by_reading_count(spark):
    rows = [make_reading("a", 0, level=100.0)] * 3 + [
        make_reading("a", 300, level=200.0)
    ]
    means_df = windows.sliding_glucose(make_df(spark, rows), length=900, period=300)
    assert collect_rows(means_df, "window_end", "avg_glucose") == [
        (300, 100),
        (600, 125),
        (900, 125),
        (1200, 200),
    ]


def test_alignment_distinguishes_missing_measure_from_zero(spark):
    readings_df = make_df(
        spark, [make_reading("a", 0, 0, None), make_reading("a", 300, None, 0.0)]
    )
    aligned_rows = collect_rows(
        windows.align_measures(readings_df), *SUMMARY_COLUMNS, "sides"
    )
    assert aligned_rows[:2] == [
        ("a", 300, 0, None, "steps_only"),
        ("a", 600, None, 0, "glucose_only"),
    ]


def test_step_totals_raises_on_int64_overflow(spark):
    readings_df = make_df(
        spark, [make_reading("a", 0, 2**63 - 1), make_reading("a", 1, 1)]
    )
    with pytest.raises(ArithmeticException, match="ARITHMETIC_OVERFLOW"):
        windows.step_totals(readings_df, 300).collect()


def test_every_reading_is_usable_or_has_rejection_reason(spark):
    times = [None, math.nan, -0.001, 0.0, 4_102_444_799.9, 4_102_444_800.0]
    rows = [("a", time, 0, math.inf, at(0)) for time in times]
    readings_df = make_df(spark, [*rows, make_reading(None, 0)])
    usable_rows = collect_rows(
        filter_usable(readings_df), "epoch_time", "glucose_level"
    )
    assert usable_rows == [(0, None), (4_102_444_799.9, None)]
    assert (
        collect_rows(filter_unusable(readings_df), "reason")
        == [("bad_account",)] + [("bad_time",)] * 4
    )


def test_single_pass_summaries_match_merged_aggregates(spark, random_readings):
    missing_glucose_rows = [
        make_reading("d", 0, 1, None),
        make_reading("e", 0, 2, math.nan),
        make_reading("a", 0, 3, None),
    ]
    readings_df = filter_usable(make_df(spark, random_readings + missing_glucose_rows))
    glucose_df = windows.sliding_glucose(readings_df, 900, 300, keep_unmeasured=True)
    merged_df = windows.cogroup(windows.step_totals(readings_df, 300), glucose_df, 300)
    assert collect_rows(
        windows.build_summaries(readings_df), *merged_df.columns
    ) == collect_rows(merged_df)


def test_merging_into_longer_windows_sums_totals_and_averages_means(spark):
    readings_df = make_df(
        spark, [make_reading("a", 0, 1, 100.0), make_reading("a", 300, 2, 200.0)]
    )
    steps_df = windows.step_totals(readings_df, 300)
    glucose_df = windows.sliding_glucose(readings_df, 900, 300)
    merged_df = windows.cogroup(steps_df, glucose_df, 600)
    assert collect_rows(merged_df, *SUMMARY_COLUMNS) == [
        ("a", 600, 3, 125),
        ("a", 1200, 0, 175),
    ]


@pytest.mark.parametrize(
    "sizes",
    [Windows(300, 600, 3_600), Windows(300, 1_000, 450), Windows(600, 60, 120)],
    ids=str,
)
def test_summaries_match_brute_force_across_periods_and_lengths(
    spark, random_readings, sizes
):
    readings_by_window = defaultdict(list)
    for account, time, steps, level, _ in random_readings:
        for window_end in range(0, 20_000, sizes.period):
            if 0 < (age := MIDNIGHT + window_end - time) <= sizes.span:
                readings_by_window[account, window_end].append((age, steps, level))
    expected = [
        (
            *key,
            sum(steps for age, steps, _ in rows if age <= sizes.steps_length),
            fmean(
                [level for age, _, level in rows if age <= sizes.glucose_length] or [0]
            ),
        )
        for key, rows in sorted(readings_by_window.items())
    ]
    assert (
        collect_rows(
            windows.build_summaries(make_df(spark, random_readings), sizes),
            *SUMMARY_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("size", [1, 2, 7])
def test_window_counts_are_independent_of_bundle_size(spark, random_readings, size):
    readings_df = make_df(spark, random_readings)
    bundles = Bundles(300, 900, size)
    counts_df = bundles.aggregate(
        bundles.assign(readings_df),
        lambda window: [F.count_if(window.in_last(900)).alias("n")],
    )
    expected = collect_rows(
        windows.build_summaries(readings_df), "account", "window_end", "n_readings"
    )
    assert (
        collect_rows(counts_df.filter("n > 0"), "account", "window_end", "n")
        == expected
    )


def test_window_sizes_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Windows(300, 0, 900)
