"""Compute and maintain the table of vehicle count and mean speed per timestamp and link."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    when,
)

from roadtick.functions.clock import in_span, timestamp_literal, time_span
from roadtick.schemas import LINK_STATS_KEY

# Tolerance for floating-point differences in mean speed caused by summation order.
SPEED_TOLERANCE = 1e-6


def link_stats_aggregates(
    counted: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Return the ``vcount`` and ``vspeed`` aggregates, optionally filtered by ``counted``.

    ``vcount`` counts events with a non-null vehicle name, including duplicates. ``vspeed`` is the
    mean of the non-null speeds, and is NaN if any of them is NaN.
    """
    name, speed = col("name"), col("speed")
    if counted is not None:
        name = when(counted, name)
        speed = when(counted, speed)
    return [count(name).alias(f"{prefix}vcount"), avg(speed).alias(f"{prefix}vspeed")]


def link_stats(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute statistics and any ``extra_aggs`` per timestamp and link for a batch or stream."""
    return events.groupBy(*LINK_STATS_KEY).agg(*link_stats_aggregates(), *extra_aggs)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key in a statistics changelog."""
    return updates.groupBy(*LINK_STATS_KEY).agg(*_latest_batch_aggregates())


def compact_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per key, with its distinct batch count as ``revisions``."""
    revisions = count_distinct("batch_id").alias("revisions")
    return updates.groupBy(*LINK_STATS_KEY).agg(*_latest_batch_aggregates(), revisions)


def _latest_batch_aggregates() -> list[Column]:
    return [
        F.max("batch_id").alias("batch_id"),
        max_by("vcount", "batch_id").alias("vcount"),
        max_by("vspeed", "batch_id").alias("vspeed"),
    ]


def compute_stats_as_of(history: DataFrame, built_at: datetime) -> DataFrame:
    """Compute statistics from the rows stored at or before ``built_at``."""
    return link_stats(history.filter(col("stored_at") <= timestamp_literal(built_at)))


def compute_revisions_since(history: DataFrame, built_at: datetime) -> DataFrame:
    """Compute current and ``old_`` statistics for keys with rows stored after ``built_at``.

    Only the time range covered by the new rows is aggregated, so the scan can skip the rest.
    """
    is_old = col("stored_at") <= timestamp_literal(built_at)
    min_time, max_time = history.filter(~is_old).agg(*time_span("time", "time")).first()
    revised = link_stats(
        history.filter(isnull("time") | in_span("time", min_time, max_time)),
        *link_stats_aggregates(is_old, "old_"),
        bool_or(is_old).alias("has_old"),
        bool_or(~is_old).alias("has_new"),
    )
    old_vcount = when(col("has_old"), col("old_vcount"))
    return (
        revised.filter("has_new")
        .withColumn("old_vcount", old_vcount)
        .drop("has_old", "has_new")
    )


def reconcile(stored_stats: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys whose stored statistics differ from those recomputed from the history.

    ``problem`` is ``missing`` (not stored), ``orphan`` (no events), ``count`` or ``speed``.
    """
    # Union the tables so the comparison reuses the shuffle that the aggregation already needs.
    events = history.select(
        *LINK_STATS_KEY, "name", "speed", lit(True).alias("is_event")
    )
    comparison = (
        events.unionByName(stored_stats, allowMissingColumns=True)
        .groupBy(*LINK_STATS_KEY)
        .agg(
            F.max("vcount").alias("stored_vcount"),
            F.max("vspeed").alias("stored_vspeed"),
            *link_stats_aggregates(prefix="expected_"),
            bool_or("is_event").alias("has_events"),
        )
        .withColumn("expected_vcount", when(col("has_events"), col("expected_vcount")))
    )
    stored_speed = col("stored_vspeed")
    expected_speed = col("expected_vspeed")
    mismatch_type = (
        when(isnull("stored_vcount"), "missing")
        .when(isnull("expected_vcount"), "orphan")
        .when(col("stored_vcount") != col("expected_vcount"), "count")
        .when(stored_speed.eqNullSafe(expected_speed), None)
        .when(F.abs(stored_speed - expected_speed) <= SPEED_TOLERANCE, None)
        .otherwise("speed")
    )
    return comparison.select(
        *LINK_STATS_KEY,
        mismatch_type.alias("problem"),
        "stored_vcount",
        "stored_vspeed",
        "expected_vcount",
        "expected_vspeed",
    ).dropna(subset="problem")
