"""Impute missing event speeds from the distance each vehicle travelled."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from roadtick.functions.clock import timestamp_literal, seconds_between
from roadtick.functions.readings import null_if_invalid
from roadtick.models.regression import fit_linear
from roadtick.operators.fixes import has_valid_location, with_adjacent_fixes
from roadtick.operators.roads import join_roads
from roadtick.toolkit.joins import join_salted
from roadtick.workspace import materialise

_SPEED_OUTLIER_RATIO = 1.5


def impute_speeds(
    history: DataFrame, links: DataFrame, train_before: datetime
) -> DataFrame:
    """Return an ``estimated_speed`` for each record with a valid location but no valid speed.

    Records from ``train_before`` onwards are held out and all get an estimate, alongside their
    ``actual_speed``, for evaluation. Reported speeds are used only as training targets.
    """
    records_df = history.filter(has_valid_location()).withColumn(
        "actual_speed", null_if_invalid("speed")
    )
    examples_df = materialise(
        _compute_move_speeds(records_df, links), "imputation-examples"
    )
    is_training = col("time") < timestamp_literal(train_before)
    estimate = fit_linear(
        examples_df.filter(is_training & isnotnull("target")),
        _build_features(),
        "target",
        untrained=coalesce("arriving", "leaving", "free_flow_speed", lit(0.0)),
        reweightings=2,
    )
    estimates_df = examples_df.select(
        "name", "time", greatest(estimate, lit(0.0)).alias("estimated_speed")
    )
    to_impute_df = records_df.filter(~is_training | isnull("actual_speed"))
    return join_salted(
        to_impute_df, estimates_df, ["name", "time"], salt_by="record_id"
    ).select("record_id", "actual_speed", "estimated_speed")


def _compute_move_speeds(records: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``arriving`` and ``leaving`` speeds per vehicle and time from the adjacent fixes."""
    # Null the target if any duplicate needs imputing, so the others cannot leak into its estimate.
    all_speeds_valid = count("actual_speed") == count("*")
    deduplicated_df = (
        records.groupBy("name", "time")
        .agg(
            min_by(struct("link", "position"), "record_id").alias("place"),
            when(all_speeds_valid, avg("actual_speed")).alias("target"),
        )
        .select("name", "time", "place.*", "target")
    )
    enriched_df = join_roads(
        deduplicated_df, links, "length_m", "free_flow_speed", how="left"
    )
    trajectory_cols = ["time", "link", "position", "length_m"]
    return with_adjacent_fixes(
        enriched_df, previous=trajectory_cols, following=trajectory_cols
    ).select(
        "name",
        "time",
        "target",
        "free_flow_speed",
        _move_speed("previous_", "").alias("arriving"),
        _move_speed("", "next_").alias("leaving"),
    )


def _move_speed(start_prefix: str, end_prefix: str) -> Column:
    """Return the mean speed between two fixes, by column prefix; null if negative or non-finite."""
    same_link = col(f"{start_prefix}link") == col(f"{end_prefix}link")
    offset = when(same_link, 0.0).otherwise(col(f"{start_prefix}length_m"))
    distance_m = offset + col(f"{end_prefix}position") - col(f"{start_prefix}position")
    speed = try_divide(
        distance_m, seconds_between(f"{start_prefix}time", f"{end_prefix}time")
    )
    return when((speed >= 0) & (speed < math.inf), speed)


def _build_features() -> list[Column]:
    """Build features that give each combination of available move speeds separate coefficients.

    Speeds far above free flow get their own coefficients, so the model learns whether they are
    real or just jumps in the reported position.
    """
    arriving = col("arriving")
    leaving = col("leaving")
    free_flow = col("free_flow_speed")
    move_speed = coalesce(arriving, leaving)
    is_outlier = move_speed > _SPEED_OUTLIER_RATIO * free_flow
    features = [
        arriving,
        leaving - arriving,
        when(arriving.isNull(), leaving),
        when(is_outlier, move_speed),
        when(is_outlier, least(arriving, leaving, free_flow)),
        when(move_speed.isNull(), free_flow),
        move_speed.isNull().cast("int"),
    ]
    return [coalesce(feature, lit(0.0)) for feature in features]
