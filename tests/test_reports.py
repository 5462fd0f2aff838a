"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

import pytest

from glucostride.plans import account_reports, feed_audits, reply_audits
from tests.building import (
    append_rows,
    announcement_payload,
    at,
    record_line,
    gzip_lines,
    make_reading,
    recommendation_payload,
    record_file_name,
    collect_rows,
    step_message,
    make_bucket_object,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: job(spark, append_rows(tmp_path, **tables))


def make_glucose_readings(*levels, first_slot=0):
    """Build one reading per five-minute slot for account 'a', skipping levels that are None."""
    slots = enumerate(levels, first_slot)
    return [
        make_reading("a", slot * 300, 0, float(level))
        for slot, level in slots
        if level is not None
    ]


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_daily_report_splits_at_midnight_and_picks_earliest_peak_window(report):
    rows = [
        make_reading("a", -1, 9, None),
        make_reading("a", 0, 2, 90.0),
        make_reading("a", 599, 3, 100.0),
    ]
    rows.append(make_reading("a", 600, 5, 110.0))
    daily_df = report(account_reports.daily_account_report, readings=rows)
    assert collect_rows(daily_df.drop("day")) == approx_rows(
        ("a", 9, 9, -600, 5, None, None, None, None),
        ("a", 10, 5, 0, 15, 100, 90, 110, 10),
    )


def test_glucose_ranges_include_boundary_closest_to_target(report):
    rows = make_glucose_readings(
        53.9, 54, 69.9, 70, 180, 180.1, 250, 250.1, None, 100
    ) + make_glucose_readings(53.9)
    assert collect_rows(
        report(account_reports.time_in_range, readings=rows)
    ) == approx_rows(("a", 45, 5, 10, 15, 10, 5, 1 / 3))


def test_episode_requires_three_consecutive_slots_and_sums_prior_hour_steps(report):
    rows = make_glucose_readings(
        69.9, 50, 60, 70, 200, 200, None, 200, 180, first_slot=-1
    )
    step_rows = [
        make_reading("a", time, n, None)
        for time, n in ((-3_901, 1), (-3_900, 2), (-300, 4))
    ]
    episodes_df = report(account_reports.glucose_episodes, readings=rows + step_rows)
    assert collect_rows(episodes_df) == [("a", -300, 600, "low", 3, 50, 2)]


def test_walk_requires_two_active_slots_and_compares_glucose_before_and_after(report):
    step_rows = [
        make_reading("a", time, n, None)
        for time, n in ((0, 300), (300, 301), (600, 299))
    ]
    isolated_active_row = make_reading("a", 900, 500, None)
    glucose_by_time = {
        -901: 1.0,
        -900: 100.0,
        -1: 120.0,
        0: 2.0,
        600: 90.0,
        2_399: 80.0,
        2_400: 3.0,
    }
    rows = [
        *step_rows,
        isolated_active_row,
        *(make_reading("a", time, 0, level) for time, level in glucose_by_time.items()),
    ]
    walks_df = report(account_reports.walk_glucose_response, readings=rows)
    assert collect_rows(walks_df) == [("a", 0, 600, 601, 110, 85)]


def test_baseline_removes_outlier_masked_by_larger_outlier(report):
    rows = make_glucose_readings(*[99, 101] * 10, 120, 999)
    baselines_df = report(account_reports.robust_glucose_baseline, readings=rows)
    assert collect_rows(baselines_df) == approx_rows(("a", 22, 20, 2, 100, 1))


def test_steady_state_uses_only_transitions_between_adjacent_slots(report):
    # With add-one smoothing, the probabilities of leaving and entering 'normal' are both 1/3.
    rows = make_glucose_readings(70, 100, 180, 100, None, 50)
    assert collect_rows(
        report(account_reports.glucose_band_steady_state, readings=rows)
    ) == approx_rows(
        ("a", "high", 0, 1 / 4), ("a", "low", 0, 1 / 4), ("a", "normal", 3, 1 / 2)
    )


def test_step_effect_fits_exact_line_and_requires_twelve_samples(report):
    steps = [500 * (slot % 2) for slot in range(18)]
    rows = [
        make_reading(account, slot * 300, n, 100.0 + slot // 6 * (3 - 20 * n / 1_000))
        for account, n_slots in (("a", 18), ("one short", 17))
        for slot, n in enumerate(steps[:n_slots])
    ]
    effects_df = report(account_reports.fit_step_effect, readings=rows)
    assert collect_rows(effects_df) == approx_rows(("a", 12, 3, -20))


def test_follow_up_window_spans_ten_minutes_exclusive_to_forty_inclusive(report):
    recommendations = [
        (n, at(0), recommendation_payload(account, steps, 140, "made-up advice"))
        for n, (account, steps) in enumerate([("a", 7), ("unheard of", 99)])
    ]
    steps_by_time = {600: 1, 600.5: 10, 2_400: 100, 2_400.5: 1_000}
    steps = [(n, at(time), step_message("a", n)) for time, n in steps_by_time.items()]
    job = reply_audits.recommendation_follow_up
    result_df = report(
        job, recommendation_messages=recommendations * 2, step_messages=steps * 2
    )
    assert collect_rows(result_df) == [("in_range", True, 2, 1, 7, 110)]


def test_drops_readings_received_at_or_after_lateness_cutoff(report):
    rows = [
        make_reading("a", 0, 1, received=299.9),
        make_reading("a", 1, 2, received=300),
    ]
    rows.append(make_reading("b", 0, 4, received=600))
    result_df = report(feed_audits.lateness_tradeoff, readings=rows)
    assert collect_rows(result_df.filter("n_dropped > 0")) == [
        (300, 0, 3, 2, 6, 2, 2, 1),
        (300, 60, 3, 1, 4, 2, 1, 1),
        (300, 300, 3, 1, 4, 2, 1, 1),
        (600, 0, 3, 1, 4, 2, 1, 1),
    ]


def test_detects_missing_minutes_between_device_files(report):
    files = [
        make_bucket_object(record_file_name(1, "02", time), None)
        for time in (0, 59, 119, 240)
    ]
    gaps_df = report(feed_audits.missing_minute_files, bucket_objects=files)
    assert collect_rows(gaps_df) == [("1", "02", 120, 240, 2)]


def test_classifies_duplicate_announcements_and_finds_double_counted_steps(
    spark, tmp_path
):
    file_names = [record_file_name(0, n, 0) for n in range(5)]
    files = [
        make_bucket_object(file_names[n], gzip_lines(record_line("a", 599, 10**n)))
        for n in range(4)
    ]
    deliveries = [(1, 1), (2, 2), (2, 2), (3, 3), (4, 3), (5, 4)]
    messages = [
        (n, at(n), announcement_payload(file_names[file_index]))
        for n, file_index in deliveries
    ]
    data_dir = append_rows(tmp_path, bucket_objects=files, announcements=messages)
    statuses_df = feed_audits.reconcile_files_announcements(spark, data_dir)
    assert [row[2:] for row in collect_rows(statuses_df)] == [
        ("unannounced", 0, 0, None, None),
        ("redelivered", 2, 1, 2, 2),
        ("reannounced", 2, 2, 3, 4),
        ("missing", 1, 1, 5, 5),
    ]
    double_counted_df = feed_audits.double_counted_steps(spark, data_dir)
    assert collect_rows(double_counted_df) == [("a", 600, 2_210, 1_110, 2)]


def test_delay_percentiles_are_exact_and_freshness_uses_minute_boundary(report):
    times = enumerate((-1, 0, 180, 181))
    messages = [
        (n, at(59.9), announcement_payload(record_file_name("03", 0, time)))
        for n, time in times
    ]
    delays_df = report(
        feed_audits.announcement_delay_by_shard, announcements=messages * 2
    )
    assert collect_rows(delays_df) == [(3, 4, -122, -121, 60, 60, 2)]
