"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest

from glucostride import settings
from glucostride.plans import (
    account_reports,
    announcing,
    feed_audits,
    windowing,
)
from tests.building import append_rows, make_reading


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job):
        job(spark, str(odd_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_for_readings(spark, configure, tmp_path, capsys):
    """Return a function that explains a job over `n_readings` rows, targeting ten rows per task."""
    configure({settings.TASK_ROWS: 10})

    def explain(job, n_readings):
        rows = [make_reading(str(n % 7), 600 * n) for n in range(n_readings)]
        job(spark, append_rows(tmp_path / str(n_readings), readings=rows)).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def hash_partition_counts(plan):
    """Return the partition count of each explicitly sized hash repartition in the plan."""
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def list_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting at the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_step_totals_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of(windowing.steps_5m)
    assert (
        "ReadSchema: struct<account:string,epoch_time:double,steps_count:bigint>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(account\).*LessThan\(epoch_time", plan
    )
    assert list_plan_operators(plan).count("Exchange") == 1


def test_manifest_does_not_read_file_content_or_shuffle(plan_of):
    plan = plan_of(announcing.file_manifest)
    assert "gz_bytes" not in plan and "Exchange" not in list_plan_operators(plan)
    assert "StringStartsWith(object_name,data/)" in plan


def test_windows_are_exploded_after_shuffle_without_join(plan_of):
    plan = plan_of(windowing.account_summary_custom_windows)
    assert plan.rindex(") Exchange") < plan.index("inline(windows")
    assert "Join" not in plan


def test_sliding_mean_prunes_steps_column(plan_of):
    assert "steps_count" not in plan_of(windowing.glucose_15m)


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (windowing.account_summary, 1),
        (windowing.account_summary_custom_windows, 1),
        (account_reports.daily_account_report, 2),
        (account_reports.fill_glucose_gaps, 2),
        (account_reports.fit_step_effect, 3),
        (account_reports.glucose_band_steady_state, 3),
        (account_reports.glucose_episodes, 3),
        (account_reports.glucose_trend, 2),
        (account_reports.steps_glucose_lag_correlation, 3),
        (account_reports.time_in_range, 2),
        (account_reports.walk_glucose_response, 3),
    ],
)
def test_readings_are_scanned_once_and_aggregated_before_shuffle(
    plan_of, job, n_shuffles
):
    operators = list_plan_operators(plan_of(job))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, n_shuffles)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize("n_readings", [3_000, 6_000])
def test_window_merge_partition_count_scales_with_input_size(
    plan_for_readings, n_readings
):
    plan = plan_for_readings(windowing.account_summary_two_pass, n_readings)
    operators = list_plan_operators(plan)
    merge_operators = operators[operators.index("Union") :]
    assert merge_operators.index("Exchange") < merge_operators.index("HashAggregate")
    assert (merge_operators.count("Exchange"), hash_partition_counts(plan)) == (
        1,
        [n_readings // 10],
    )


@pytest.mark.parametrize("n_readings", [3_000, 6_000])
@pytest.mark.parametrize(
    "job", [feed_audits.lateness_tradeoff, feed_audits.reading_quality_daily]
)
def test_audits_repartition_before_aggregating_to_bound_rows_per_task(
    plan_for_readings, job, n_readings
):
    plan = plan_for_readings(job, n_readings)
    operators = list_plan_operators(plan)
    assert operators.index("Exchange") < operators.index("HashAggregate")
    assert (operators.count("Exchange"), hash_partition_counts(plan)) == (
        2,
        [n_readings // 10],
    )
