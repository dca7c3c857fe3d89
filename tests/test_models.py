"""Tests that models score the expected rows, beat baselines on held-out data and avoid leakage."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from roadtick.functions.clock import timestamp_literal
from roadtick.models import (
    route_choice,
    speed_forecast,
    speed_imputation,
    stop_risk,
    trip_duration,
)
from roadtick.models.link_behaviour import PROFILE_FEATURES, cluster_profiles
from roadtick.models.regression import fit_linear
from roadtick.operators.fixes import select_fixes
from roadtick.plans import learning, learning_sql
from roadtick.sources.tables import read_tables
from tests.building import at, event, create_df, history, road
from tests.comparing import assert_matches_sql, assert_same_rows, connect, collect_rows

TRAIN_TEST_CUTOFF = datetime(2024, 6, 6)

MODELS = {
    learning.cluster_link_profiles: learning_sql.LINK_PROFILES,
    learning.forecast_link_speed: learning_sql.MINUTES_TO_FORECAST,
    learning.predict_trip_duration: learning_sql.TRIPS_TO_PREDICT,
    learning.predict_next_link: learning_sql.CHOICES_TO_PREDICT,
    learning.predict_vehicle_stop: learning_sql.STOPS_TO_PREDICT,
    learning.impute_missing_speeds: learning_sql.SPEEDS_TO_ESTIMATE,
}
PREDICTORS = list(MODELS)[1:]


def run_and_validate(job, spark, data_dir: str) -> pd.DataFrame:
    """Run the job, validate its rows and estimates, and return the result as a pandas DataFrame."""
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), data_dir, MODELS[job])
    rows = collect_rows(result_df)
    assert_valid_estimates(rows)
    return pd.DataFrame(rows, columns=result_df.columns)


def assert_valid_estimates(rows: list[tuple]) -> None:
    assert rows
    if not any(isinstance(row[-1], str) for row in rows):
        assert all(0 <= row[-1] < math.inf for row in rows)


@pytest.mark.parametrize("job", MODELS)
def test_estimates_are_valid_on_edge_case_data(spark, awkward_dir, job):
    run_and_validate(job, spark, awkward_dir)


@pytest.mark.parametrize("job", PREDICTORS)
def test_predictors_work_without_training_data(spark, awkward_dir, job):
    assert_valid_estimates(
        collect_rows(job(spark, awkward_dir, train_before="1/1/2000 0:0:0"))
    )


def test_speed_forecast_beats_persistence_baseline(spark, sample_dir):
    pdf = run_and_validate(learning.forecast_link_speed, spark, sample_dir)
    model_error, baseline_error = (
        np.linalg.norm(pdf[prediction_col] - pdf.actual_speed)
        for prediction_col in ("predicted_speed", "previous_speed")
    )
    assert model_error <= 0.8 * baseline_error


def test_trip_duration_model_beats_mean_baseline(spark, sample_dir):
    pdf = run_and_validate(learning.predict_trip_duration, spark, sample_dir)
    trips = connect(sample_dir).sql(learning_sql.TRIP_DURATIONS).df()
    baseline_errors = (
        pdf.actual_seconds
        - trips[trips.start_time < TRAIN_TEST_CUTOFF].actual_seconds.mean()
    ).abs()
    assert (
        pdf.actual_seconds - pdf.predicted_seconds
    ).abs().mean() <= 0.7 * baseline_errors.mean()


def test_route_choice_beats_most_frequent_successor_baseline(spark, sample_dir):
    pdf = run_and_validate(learning.predict_next_link, spark, sample_dir)
    choices = connect(sample_dir).sql(learning_sql.LINK_CHOICES).df()
    top_successor = (
        choices[choices.completed < TRAIN_TEST_CUTOFF]
        .groupby("link")
        .actual_link.agg(lambda s: s.mode()[0])
    )
    baseline_accuracy = (pdf.link.map(top_successor) == pdf.actual_link).mean()
    assert (pdf.predicted_link == pdf.actual_link).mean() > baseline_accuracy + 0.05


def test_stop_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    pdf = run_and_validate(learning.predict_vehicle_stop, spark, sample_dir)
    positives = pdf.standing.sum()
    negatives = (~pdf.standing).sum()
    rank_sum = pdf.probability.rank()[pdf.standing].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.85
    assert pdf.probability.mean() == pytest.approx(pdf.standing.mean(), abs=0.03)


def test_speed_imputation_beats_mean_baseline(spark, sample_dir):
    pdf = run_and_validate(learning.impute_missing_speeds, spark, sample_dir).dropna()
    speeds = connect(sample_dir).sql(learning_sql.LOCATED_SPEEDS).df()
    baseline_errors = (
        pdf.actual_speed - speeds[speeds.time < TRAIN_TEST_CUTOFF].actual_speed.mean()
    ).abs()
    assert (
        pdf.actual_speed - pdf.estimated_speed
    ).abs().mean() <= 0.1 * baseline_errors.mean()


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    pdf = run_and_validate(learning.cluster_link_profiles, spark, sample_dir)
    points = pdf[PROFILE_FEATURES].to_numpy()
    centroids = pdf.groupby("cluster")[PROFILE_FEATURES].mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(pdf.cluster)) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster].sum()
        <= 0.4 * ((points - points.mean(0)) ** 2).sum()
    )


def test_regression_fits_high_speeds_and_is_robust_to_outliers(spark):
    inliers = [(float(speed), speed + 20.0) for speed in range(50, 90)]
    train_df = create_df(
        spark, "x double, y double", inliers + [(60.0, 1e30), (1e300, 5.0), (70.0, 0.0)]
    )
    prediction_expr = fit_linear(
        train_df, [col("x")], "y", untrained=lit(0.0), reweightings=3
    )
    [(predicted,)] = collect_rows(
        create_df(spark, "x double", [(100.0,)]).select(prediction_expr)
    )
    assert predicted == pytest.approx(120, abs=0.5)


def test_forecast_and_imputation_support_speeds_above_fifty(spark):
    stats = [
        (at(60 * minute), "AB", 1, 60.0 + 20 * (minute % 2)) for minute in range(12)
    ]
    links_df = create_df(spark, "road_links", [road("A", "B", 9000.0)])
    stats = create_df(spark, "stored_link_stats", stats)
    forecast_df = speed_forecast.forecast_link_speed(stats, links_df, at(600))
    # Reported speeds are 10% above the true speeds, a bias that can only be learned in training.
    fixes = [
        event(v, 5 * n, "AB", 5.0 * n * v, 1.1 * v)
        for v in (60, 70, 80)
        for n in range(9)
    ]
    imputed_df = speed_imputation.impute_speeds(history(spark, fixes), links_df, at(30))
    for *_, actual, predicted in collect_rows(forecast_df) + collect_rows(imputed_df):
        assert predicted == pytest.approx(actual, abs=0.5)


def test_regression_fits_single_training_example(spark):
    train_df = create_df(spark, "x double, y double", [(1.0, 7.0)])
    prediction_expr = fit_linear(
        train_df, [col("x"), col("x") * 2], "y", untrained=lit(0.0)
    )
    assert collect_rows(train_df.select(prediction_expr)) == [(7.0,)]


def test_identical_profiles_are_assigned_to_same_cluster(spark):
    schema = ", ".join(f"{name} double" for name in PROFILE_FEATURES)
    clustered_df = cluster_profiles(
        create_df(spark, schema, [(1.0, 0.0, 0.0), (0.0, 1.0, 0.5)] * 3)
    )
    assert clustered_df.distinct().count() == 2


class TestNoLookAhead:
    """Changing data after a given timestamp must not affect predictions made up to that time."""

    NOW = datetime(2024, 6, 6, 8, 16)

    def predictions(self, result_df, time_col: str):
        past_df = result_df.where(col(time_col) <= timestamp_literal(self.NOW))
        rows = collect_rows(
            past_df.select(result_df.columns[0], time_col, result_df.columns[-1])
        )
        assert rows
        return rows

    @pytest.mark.parametrize(
        ("predict", "time"),
        [
            (trip_duration.predict_trip_duration, "start_time"),
            (route_choice.predict_next_link, "time"),
            (stop_risk.predict_stops, "time"),
        ],
    )
    def test_predictions_ignore_future_fixes(self, spark, sample_dir, predict, time):
        history_df, links_df = read_tables(
            spark, sample_dir, "raw_positions", "road_links"
        )
        fixes_df = select_fixes(history_df)
        is_future = col("time") > timestamp_literal(self.NOW)
        overrides = {
            "speed": 0.0,
            "position": 1.0,
            "link": "elsewhere",
            "destination": "elsewhere",
        }
        perturbed_df = fixes_df.withColumns(
            {
                name: when(is_future, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )
        before = self.predictions(predict(fixes_df, links_df, TRAIN_TEST_CUTOFF), time)
        after = {
            row[:2]: row
            for row in self.predictions(
                predict(perturbed_df, links_df, TRAIN_TEST_CUTOFF), time
            )
        }
        assert_same_rows([after[row[:2]] for row in before], before)

    def test_speed_forecast_ignores_future_speeds(self, spark, sample_dir):
        stats_df, links_df = read_tables(
            spark, sample_dir, "stored_link_stats", "road_links"
        )
        perturbed_speed = col("vspeed") / when(
            col("time") >= timestamp_literal(self.NOW), 2
        ).otherwise(1)
        before, after = (
            self.predictions(
                speed_forecast.forecast_link_speed(df, links_df, TRAIN_TEST_CUTOFF),
                "minute_start",
            )
            for df in (stats_df, stats_df.withColumn("vspeed", perturbed_speed))
        )
        assert_same_rows(after, before)

    def test_imputation_ignores_held_out_speeds(self, spark, sample_dir):
        history_df, links_df = read_tables(
            spark, sample_dir, "raw_positions", "road_links"
        )
        masked_df = history_df.withColumn(
            "speed",
            when(col("time") < timestamp_literal(TRAIN_TEST_CUTOFF), col("speed")),
        )
        before, after = (
            speed_imputation.impute_speeds(df, links_df, TRAIN_TEST_CUTOFF).drop(
                "actual_speed"
            )
            for df in (history_df, masked_df)
        )
        assert_same_rows(after, before)
