"""Forecast each link's mean speed one minute ahead."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
)

from roadtick.functions.clock import (
    MINUTE,
    add_seconds,
    timestamp_literal,
    seconds_between,
    window_start,
)
from roadtick.functions.readings import weighted_mean_speed
from roadtick.models.regression import fit_linear
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.roads import join_roads, select_valid_stats
from roadtick.workspace import materialise


def forecast_link_speed(
    stats: DataFrame, links: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the minutes before ``train_before`` and forecast all later ones.

    All links share one linear model, so low-traffic and unmapped links are covered too. A minute
    gets a forecast if the link had traffic in both that minute and the previous one. Without
    training data, the forecast falls back to the previous minute's speed.
    """
    examples_df = materialise(
        _pair_consecutive_minutes(stats, links), "forecast-examples"
    )
    is_training = col("minute_start") < timestamp_literal(train_before)
    forecast = fit_linear(
        examples_df.filter(is_training),
        _build_features(),
        "actual_speed",
        untrained=col("previous_speed"),
    )
    return examples_df.filter(~is_training).select(
        "link",
        "minute_start",
        "previous_speed",
        "actual_speed",
        greatest(forecast, lit(0.0)).alias("predicted_speed"),
    )


def _pair_consecutive_minutes(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each minute's speed with the features available at the start of that minute."""
    minute_start = window_start("time", MINUTE)
    # Explode each row into its own minute and the next, to pair minutes in a single aggregation.
    exploded_df = select_valid_stats(stats).withColumn(
        "minute_start", explode(array(minute_start, add_seconds(minute_start, MINUTE)))
    )
    is_previous_minute = col("time") < col("minute_start")
    previous_time = when(is_previous_minute, col("time"))
    minute_stats_df = exploded_df.groupBy("link", "minute_start").agg(
        weighted_mean_speed(~is_previous_minute).alias("actual_speed"),
        weighted_mean_speed(is_previous_minute).alias("previous_speed"),
        max_by("vspeed", previous_time).alias("last_speed"),
        F.max(previous_time).alias("last_time"),
    )
    paired_df = minute_stats_df.dropna(subset=["actual_speed", "previous_speed"])
    return join_roads(paired_df, links, "free_flow_speed", "signal_group", how="left")


def _build_features() -> list[Column]:
    """Build the speed features and their interactions with link occupancy.

    Speeds revert to a road-specific baseline unless the same vehicles are still on the link.
    """
    previous_speed = col("previous_speed")
    free_flow = coalesce("free_flow_speed", previous_speed)
    signal_interaction = free_flow * isnotnull("signal_group").cast("int")
    still_occupied = (
        seconds_between("last_time", "minute_start") <= TICK_SECONDS
    ).cast("int")
    base_features = [previous_speed, free_flow, signal_interaction]
    return base_features + [
        still_occupied * speed for speed in (*base_features, col("last_speed"))
    ]
