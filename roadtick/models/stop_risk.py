"""Predict the probability that a vehicle will be stationary a few seconds from now."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    when,
)

from roadtick.functions.clock import add_seconds, timestamp_literal
from roadtick.functions.readings import (
    STATIONARY_SPEED_THRESHOLD,
    null_if_invalid,
    is_stationary,
)
from roadtick.operators.fixes import is_valid_fix
from roadtick.operators.roads import join_roads
from roadtick.toolkit.joins import broadcast_if_small, join_lookup
from roadtick.workspace import materialise

# Bin edges: speed in metres per second, and headway in seconds at that speed.
_SPEED_BIN_EDGES = (STATIONARY_SPEED_THRESHOLD, 5, 10, 15)
_HEADWAY_BIN_EDGES = (1, 3, 5, 7, 10, 20, 50)

# Feature groups from coarsest to finest, and the maximum cardinality of the finest.
_FEATURE_GROUPS = (
    ["speed_class", "at_signal"],
    ["speed_class", "at_signal", "to_stop_line", "to_leader"],
)
_MAX_FEATURE_COMBINATIONS = (
    (len(_SPEED_BIN_EDGES) + 1) * 2 * (len(_HEADWAY_BIN_EDGES) + 2) ** 2
)

# Smoothing weight of the prior (the coarser group's estimate), as a pseudo-count of examples.
_PRIOR_EXAMPLES = 5


def predict_stops(
    history: DataFrame,
    links: DataFrame,
    train_before: datetime,
    seconds_ahead: int = 10,
) -> DataFrame:
    """Estimate stop rates per feature combination before ``train_before`` and score later fixes.

    A fix is used as an example only if its vehicle has another fix exactly ``seconds_ahead``
    later, which provides the ``standing`` label.
    """
    examples = materialise(
        _build_examples(history, links, seconds_ahead), "stop-examples"
    )
    training_counts = (
        examples.filter(
            col("time")
            < timestamp_literal(train_before - timedelta(seconds=seconds_ahead))
        )
        .groupBy(*_FEATURE_GROUPS[-1])
        .agg(count_if("standing").alias("stops"), count("*").alias("seen"))
    )

    scored = examples.filter(col("time") >= timestamp_literal(train_before))
    scored = scored.withColumn("probability", lit(0.5))
    for feature_cols in _FEATURE_GROUPS:
        group_counts = training_counts.groupBy(*feature_cols).agg(
            *(F.sum(c).alias(c) for c in ("stops", "seen"))
        )
        prior_stops = _PRIOR_EXAMPLES * col("probability")
        smoothed = (col("stops") + prior_stops) / (col("seen") + _PRIOR_EXAMPLES)
        scored = (
            join_lookup(
                scored,
                broadcast_if_small(group_counts, _MAX_FEATURE_COMBINATIONS),
                feature_cols,
                "left",
            )
            .withColumn("probability", coalesce(smoothed, "probability"))
            .drop("stops", "seen")
        )
    return scored.select("name", "time", "standing", "probability")


def _build_examples(
    history: DataFrame, links: DataFrame, seconds_ahead: int
) -> DataFrame:
    """Pair each fix's features with its label.

    Each record is keyed twice: by its own time for the features, and by ``seconds_ahead`` earlier
    for the label. A single aggregation then deduplicates by lowest ``record_id`` and pairs the two.
    """
    clamped_speed = greatest("speed", lit(STATIONARY_SPEED_THRESHOLD))
    features = {
        "speed_class": _bucketise(col("speed"), _SPEED_BIN_EDGES),
        "at_signal": isnotnull("signal_group"),
        "to_stop_line": _bucketise(
            (col("length_m") - col("position")) / clamped_speed, _HEADWAY_BIN_EDGES
        ),
        "to_leader": _bucketise(
            null_if_invalid("spacing") / clamped_speed, _HEADWAY_BIN_EDGES
        ),
    }
    feature_record_id, label_record_id = (
        when(col("ahead") == offset, col("record_id")) for offset in (0, seconds_ahead)
    )
    return (
        join_roads(
            history.filter(is_valid_fix()),
            links,
            "length_m",
            "signal_group",
            how="left",
        )
        .withColumns(features)
        .withColumn("ahead", explode(lit([0, seconds_ahead])))
        .groupBy("name", add_seconds("time", -col("ahead")).alias("time"))
        .agg(
            *(min_by(name, feature_record_id).alias(name) for name in features),
            min_by(is_stationary(), label_record_id).alias("standing"),
        )
        .dropna(subset=["speed_class", "standing"])
    )


def _bucketise(value: Column, bin_edges: tuple[float, ...]) -> Column:
    """Return the bin index: the number of edges at or below ``value``. Null is its own bin."""
    return sum((value >= edge).cast("int") for edge in bin_edges)
