"""Test the ML models on held-out accuracy and recovery of known patterns in synthetic data."""

from itertools import product
from random import Random
from string import ascii_lowercase
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.learning import anomalies, day_shapes, outlook, themes
from glucostride.learning.clustering import fit_best_kmeans
from glucostride.learning.linear import LinearModel
from glucostride.plans import learning
from tests.building import (
    at,
    make_df,
    make_reading,
    recommendation_payload,
    collect_rows,
)
from tests.comparing import assert_matches_sql_definition

DAY = 86_400


def area_under_curve(labels, scores):
    positive_ranks = scores.rank()[labels]
    n_positive = labels.sum()
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_forecast_beats_naive_baseline(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    result_df = learning.forecast_glucose_30m(
        spark, str(data_dir), model_dir=str(tmp_path)
    )
    assert_matches_sql_definition(result_df, "forecast_glucose_30m", data_dir)
    predictions = result_df.toArrow().to_pandas()
    naive_error = np.linalg.norm(predictions.level - predictions.actual)
    assert (
        np.linalg.norm(predictions.predicted - predictions.actual) < 0.9 * naive_error
    )
    assert LinearModel.load(spark, tmp_path).weights


def test_low_glucose_risk_is_calibrated_and_beats_baseline_auc(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = learning.predict_low_glucose(spark, str(data_dir))
    assert_matches_sql_definition(result_df, "predict_low_glucose", data_dir)
    predictions = result_df.toArrow().to_pandas()
    assert predictions.risk.between(0, 1).all()
    assert (
        (predictions.risk - predictions.went_low) ** 2
    ).mean() < 0.85 * predictions.went_low.var(ddof=0)
    baseline_auc = area_under_curve(predictions.went_low, -predictions.level)
    assert area_under_curve(predictions.went_low, predictions.risk) > baseline_auc


def test_future_readings_do_not_leak_into_model_or_earlier_forecasts(spark):
    def forecast_until(rows, end):
        readings_df = make_df(spark, rows)
        forecast_df = outlook.forecast(
            readings_df, outlook.train_forecast(readings_df, at(100 * 300))
        )
        return [
            value
            for start, value in collect_rows(forecast_df, "slot_start", "predicted")
            if start < end
        ]

    rng = Random(6)
    rows = [
        make_reading("a", n * 300, n * 7 % 500, rng.uniform(60, 200))
        for n in range(150)
    ]
    rows += [
        make_reading("a", 600, None, None),
        make_reading("a", 900, -(10**12), 999.0),
    ]
    future_rows = [make_reading("a", n * 300, 999, 300.0) for n in range(120, 150)]
    end = 120 * 300
    assert forecast_until(rows + future_rows, end) == pytest.approx(
        forecast_until(rows, end)
    )


def test_forecast_and_risk_fall_back_to_current_level_without_history(spark):
    readings_df = make_df(
        spark, [make_reading("a", 0, level=75.0), make_reading("a", 1_800, level=150.0)]
    )
    forecast_df = outlook.forecast(
        readings_df, outlook.train_forecast(readings_df, at(0))
    )
    assert collect_rows(forecast_df, "level", "predicted") == [(75, 75), (150, 150)]
    risk_df = outlook.low_risk(readings_df, outlook.train_low_risk(readings_df, at(0)))
    (_, risk_at_75), (_, risk_at_150) = collect_rows(risk_df, "level", "risk")
    assert 1 > risk_at_75 > risk_at_150 > 0


def make_daily_profiles_df(spark, profiles):
    rows = [
        make_reading(str(account), quarter * DAY // 4, level=float(level))
        for account, profile in enumerate(profiles)
        for quarter, level in enumerate(profile)
    ]
    return make_df(spark, rows)


def test_recovers_daily_profile_clusters_ordered_by_glucose_level(spark):
    centroids = [
        (80, 80, 80, 80),
        (90, 160, 90, 90),
        (90, 90, 100, 190),
        (250, 250, 250, 250),
    ]
    rng = Random(7)
    true_labels = [0] * 60 + [1] * 25 + [2] * 12 + [3] * 3
    profiles = [
        [level + rng.gauss(0, 4) for level in centroids[label]] for label in true_labels
    ]
    incomplete_profiles = [(100, 100, 100), (100, 100, 100, 999)]
    clustered_df = day_shapes.cluster_days(
        make_daily_profiles_df(spark, profiles + incomplete_profiles)
    )
    assert dict(collect_rows(clustered_df, "account", "cluster_no")) == {
        str(account): label for account, label in enumerate(true_labels)
    }


@pytest.mark.parametrize(
    "levels", [[100], [100, 120], [100, 100.001, 101, 600]], ids=str
)
def test_cluster_count_matches_distinct_profile_count(spark, levels):
    profiles = [[level] * 4 for level in levels + [100] * 40]
    clustered_df = day_shapes.cluster_days(make_daily_profiles_df(spark, profiles))
    clusters = collect_rows(clustered_df.select("cluster_no", "mean_00").distinct())
    assert clusters == list(enumerate(levels))


def test_concurrent_kmeans_fits_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)
    properties_by_seed = {}

    class RecordingKMeans(KMeans):
        def _fit(self, dataset):
            inherited = sc.getLocalProperty("test.owner")
            sc.setLocalProperty("test.owner", str(self.getSeed()))
            barrier.wait()
            properties_by_seed[self.getSeed()] = inherited, sc.getLocalProperty(
                "test.owner"
            )
            return super()._fit(dataset)

    sc.setLocalProperty("test.owner", "caller")
    features_df = spark.range(4).select(
        F.array(F.col("id").cast("double")).alias("features")
    )
    fit_best_kmeans(features_df, RecordingKMeans(k=2), n_starts=3)
    assert properties_by_seed == {seed: ("caller", str(seed)) for seed in range(3)}


def test_sample_profiles_are_assigned_to_nearest_centroid(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = learning.cluster_day_profiles(spark, str(data_dir))
    assert_matches_sql_definition(result_df, "cluster_day_profiles", data_dir)
    profiles = result_df.toArrow().to_pandas()
    centroids = (
        profiles.groupby("cluster_no")[day_shapes.QUARTER_COLUMNS].mean().to_numpy()
    )
    distances = np.linalg.norm(
        profiles[day_shapes.QUARTER_COLUMNS].to_numpy()[:, None] - centroids, axis=2
    )
    assert (distances.argmin(axis=1) == profiles.cluster_no).all()


def test_faulty_sensors_and_behavior_changes_have_highest_anomaly_scores(spark):
    rng, rows = Random(8), []
    for account, day in product(range(30), range(5)):
        level = 100 + account + rng.gauss(0, 3)
        pace = 5 * 1.15**account
        for slot in range(48):
            steps = round(pace * rng.uniform(1, 3)) * (slot % 2)
            measured_level = level + 15 * np.sin(slot / 5) + rng.gauss(0, 2)
            if day == 2:
                measured_level = {
                    0: 110.0,
                    1: 999.0 if slot % 3 else measured_level,
                }.get(account, measured_level)
                steps *= 30 if account == 2 else 1
            rows.append(
                make_reading(
                    str(account), day * DAY + slot * 300, steps, measured_level
                )
            )
    rows.append(make_reading("one reading", 0, None, None))
    scored_df = anomalies.score_daily_anomalies(make_df(spark, rows))
    assert scored_df.dropna(subset="score").count() == 30 * 5 + 1
    stuck_sensor, failing_sensor, behavior_change = (
        scored_df.where("unusual").orderBy("account").collect()
    )
    assert (stuck_sensor.account, stuck_sensor.main_trait) == ("0", "variability")
    assert (failing_sensor.account, failing_sensor.main_trait) == (
        "1",
        "missing_levels",
    )
    assert (behavior_change.account, behavior_change.main_trait) == ("2", "pace")
    assert (
        behavior_change.population_distance
        < anomalies.ANOMALY_THRESHOLD
        < behavior_change.habit_distance
    )


def make_replies_df(spark, levels_and_texts):
    rows = [
        (message_id, at(0), recommendation_payload("a", 0, level, text))
        for message_id, (level, text) in enumerate(levels_and_texts)
    ]
    return make_df(spark, rows + rows[:5], schemas.MESSAGES)


def test_recovers_reply_themes_and_their_glucose_bands(spark):
    # These replies are synthetic test data.
    terms_by_level = {
        60: ["juice", "snack", "fruit", "pause"],
        100: ["steady", "routine", "sleep", "calm"],
        200: ["stroll", "water", "portion", "greens"],
    }
    rng = Random(9)
    replies = [
        (
            level,
            f"At {level} mg: the {', '.join(rng.sample(terms_by_level[level], 3)).upper()}!",
        )
        for level in [60] * 20 + [100] * 60 + [200] * 20
    ]
    themes_df = themes.cluster_reply_themes(
        make_replies_df(spark, [*replies, (100, ""), (100, "12 😀")]), 3
    )
    assert [
        (band, set(terms.split(", ")), n_replies, lift)
        for band, terms, n_replies, lift in collect_rows(
            themes_df, "band", "terms", "n_replies", "lift"
        )
    ] == [
        ("high", set(terms_by_level[200]), 20, 5),
        ("in_range", set(terms_by_level[100]), 60, pytest.approx(5 / 3)),
        ("low", set(terms_by_level[60]), 20, 5),
    ]


def test_identical_replies_form_a_single_theme(spark):
    themes_df = themes.cluster_reply_themes(
        make_replies_df(spark, [(100, "Walk.")] * 10), 4
    )
    assert collect_rows(themes_df, "terms", "n_replies", "share") == [("walk", 10, 1)]


def test_rare_terms_form_themes_in_large_vocabulary(spark):
    # These replies are synthetic test data.
    common_text = " ".join(
        "x" + "".join(letters) for letters in product(ascii_lowercase, repeat=3)
    )
    replies_df = make_replies_df(
        spark, [(100, common_text)] * 6 + [(60, "ox")] * 2 + [(200, "ax")] * 2
    )
    terms_by_band = dict(
        collect_rows(themes.cluster_reply_themes(replies_df, 3), "band", "terms")
    )
    assert len(common_text.split()) > 2**14 and (
        terms_by_band["low"],
        terms_by_band["high"],
    ) == ("ox", "ax")
