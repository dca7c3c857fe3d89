"""Models fitted to the stores. Predictors train on pre-``train_before`` rows and score the rest."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.functions.clock import parse_bound_datetime
from roadtick.models import (
    incidents,
    link_behaviour,
    route_choice,
    signal_timing,
    speed_forecast,
    speed_imputation,
    stop_risk,
    trip_duration,
)
from roadtick.plans.defaults import TRAIN_BEFORE
from roadtick.plans.vehicles import stored_fixes
from roadtick.sources.tables import read_table, read_tables


def fit_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed on density for each road to estimate its free-flow speed and jam density."""
    stats, links = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return link_behaviour.fit_speed_density(stats, links)


def cluster_link_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster roads by their traffic profiles."""
    stats, links = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return link_behaviour.cluster_profiles(
        link_behaviour.link_profiles(stats, links), clusters
    )


def link_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a link's mean speed is an outlier for that link."""
    return link_behaviour.speed_anomalies(
        read_table(spark, data_dir, "stored_link_stats")
    )


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect blockages and breakdowns, excluding signal queues, with location, start and end."""
    links, nodes = read_tables(spark, data_dir, "road_links", "road_nodes")
    return incidents.detect_incidents(stored_fixes(spark, data_dir), links, nodes)


def estimate_signal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's planned cycle length and, where detectable, the observed one."""
    links, nodes = read_tables(spark, data_dir, "road_links", "road_nodes")
    return signal_timing.estimate_cycles(stored_fixes(spark, data_dir), links, nodes)


def forecast_link_speed(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each link's mean speed one minute ahead, alongside the actual speed."""
    stats, links = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return speed_forecast.forecast_link_speed(
        stats, links, parse_bound_datetime(train_before)
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict each trip's duration at departure, alongside the actual duration."""
    fixes = stored_fixes(spark, data_dir)
    links = read_table(spark, data_dir, "road_links")
    return trip_duration.predict_trip_duration(
        fixes, links, parse_bound_datetime(train_before)
    )


def predict_next_link(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the next link at each link change, alongside the link actually taken."""
    fixes = stored_fixes(spark, data_dir)
    links = read_table(spark, data_dir, "road_links")
    return route_choice.predict_next_link(
        fixes, links, parse_bound_datetime(train_before)
    )


def predict_vehicle_stop(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of being stationary ten seconds after each fix, with the outcome."""
    history, links = read_tables(spark, data_dir, "raw_positions", "road_links")
    return stop_risk.predict_stops(history, links, parse_bound_datetime(train_before))


def impute_missing_speeds(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing event speeds, and estimate held-out speeds for evaluation."""
    history, links = read_tables(spark, data_dir, "raw_positions", "road_links")
    return speed_imputation.impute_speeds(
        history, links, parse_bound_datetime(train_before)
    )
