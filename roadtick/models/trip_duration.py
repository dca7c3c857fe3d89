"""Predict a trip's duration from its first fix."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, struct

from roadtick.functions.clock import add_seconds, timestamp_literal, seconds_between
from roadtick.operators.fixes import MAX_GAP_SECONDS
from roadtick.operators.roads import join_roads
from roadtick.operators.trips import summarise_trips
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.sequences import earliest
from roadtick.workspace import materialise

# Grouping keys from coarsest to finest. A trip starts on its ``link``, which leads to ``to_node``.
_GROUPING_LEVELS = (
    ["destination"],
    ["to_node", "destination"],
    ["link", "destination"],
)

# Smoothing weight of the prior (the coarser group's estimate), as a pseudo-count of trips.
_PRIOR_TRIPS = 0.5


def predict_trip_duration(
    fixes: DataFrame, links: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on trips known to have ended by ``train_before`` and predict those that start later.

    The prediction starts at the global median and moves towards the median of each finer group,
    weighted by that group's trip count. Unseen groups fall back to the coarser estimate.
    """
    first_fix = earliest(struct("origin", "destination", "link"))
    observed_trips = summarise_trips(fixes, start=first_fix).select(
        "name",
        "start_time",
        "end_time",
        "start.value.*",
        seconds_between("start_time", "end_time").alias("actual_seconds"),
    )
    trips = materialise(
        join_roads(observed_trips, links, "to_node", how="left"), "trip-examples"
    )
    training = trips.filter(
        add_seconds("end_time", MAX_GAP_SECONDS) < timestamp_literal(train_before)
    )
    median = percentile_approx("actual_seconds", 0.5)

    global_median = coalesce(training.agg(median).scalar(), lit(0.0))
    predictions = trips.filter(col("start_time") >= timestamp_literal(train_before))
    predictions = predictions.withColumn("predicted_seconds", global_median)
    for group_cols in _GROUPING_LEVELS:
        group_stats = training.groupBy(*group_cols).agg(
            median.alias("median"), count("*").alias("trips")
        )
        prior = col("predicted_seconds")
        weight = col("trips") / (col("trips") + _PRIOR_TRIPS)
        smoothed = coalesce(prior + weight * (col("median") - prior), prior)
        predictions = (
            join_lookup(predictions, group_stats, group_cols, "left")
            .withColumn("predicted_seconds", smoothed)
            .drop("median", "trips")
        )
    return predictions.drop("end_time", "link", "to_node")
