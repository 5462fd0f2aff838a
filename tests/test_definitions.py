"""Check every job's output against its reference SQL definition."""

import pytest

from glucostride import settings
from glucostride.plans import catalog
from glucostride.sources.datasets import TABLE_SCHEMAS
from tests.building import append_rows
from tests.comparing import (
    DEFINITIONS,
    PARTIAL_DEFINITIONS,
    assert_matches_sql_definition,
)

JOBS = catalog.jobs()

# Jobs that choose an execution plan based on input size.
MEASURING_JOBS = [
    "announcement_dead_letters",
    "announcement_delay_by_shard",
    "balance_step_feed",
    "expire_raw_readings",
    "glucose_day_profile",
    "ingest_announced_files",
    "merge_backfill_readings",
    "misfiled_readings",
    "recommend_with_reply_cache",
    "refresh_backfilled_windows",
    "retry_empty_recommendations",
    "robust_glucose_baseline",
    "stage_archive_as_feed",
    "stream_feed_throughput",
]

# Jobs that partition each account's history into time ranges.
TIMELINE_JOBS = [
    "fill_glucose_gaps",
    "fit_step_effect",
    "glucose_band_steady_state",
    "glucose_episodes",
    "glucose_trend",
    "smooth_glucose",
    "steps_glucose_lag_correlation",
    "stream_wear_sessions",
    "walk_glucose_response",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    append_rows(data_dir, **{name: [] for name in TABLE_SCHEMAS})
    return data_dir


@pytest.mark.parametrize("job", DEFINITIONS)
def test_matches_sql_on_sample_data(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    assert_matches_sql_definition(JOBS[job](spark, str(data_dir)), job, data_dir)


@pytest.mark.parametrize("job", DEFINITIONS | PARTIAL_DEFINITIONS)
def test_matches_sql_on_edge_cases(spark, odd_dir, job):
    assert_matches_sql_definition(JOBS[job](spark, str(odd_dir)), job, odd_dir)


@pytest.mark.parametrize("job", MEASURING_JOBS)
def test_matches_sql_with_large_input_plans(spark, configure, odd_dir, job):
    configure(
        {
            settings.BROADCAST_BYTES: 0,
            settings.GROUP_ROWS: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_matches_sql_definition(JOBS[job](spark, str(odd_dir)), job, odd_dir)


@pytest.mark.parametrize("job", TIMELINE_JOBS)
def test_matches_sql_with_history_partitioned_by_day(
    spark, configure, data_root, odd_dir, job
):
    configure({settings.GROUP_ROWS: 288})
    for data_dir in (odd_dir, data_root / "sf0.01"):
        assert_matches_sql_definition(JOBS[job](spark, str(data_dir)), job, data_dir)


@pytest.mark.parametrize(
    "job", [*MEASURING_JOBS, *sorted(JOBS.keys() - DEFINITIONS.keys())]
)
def test_size_adaptive_and_ml_jobs_accept_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, str(empty_dir)).isEmpty()


def test_lateness_tradeoff_reports_every_threshold_on_empty_input(spark, empty_dir):
    job = "lateness_tradeoff"
    assert_matches_sql_definition(JOBS[job](spark, str(empty_dir)), job, empty_dir)


@pytest.mark.parametrize("job", ["lateness_tradeoff", "reading_quality_daily"])
def test_audits_match_sql_for_oversized_and_single_row_groups(
    spark, configure, odd_dir, job
):
    configure({settings.GROUP_ROWS: 1})
    assert_matches_sql_definition(JOBS[job](spark, str(odd_dir)), job, odd_dir)
