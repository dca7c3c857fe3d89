"""Trajectory analysis: travel demand, origin waiting times and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from roadtick.functions.readings import all_not_null, is_valid_reading
from roadtick.operators.events import WAITING, TickGrid
from roadtick.toolkit.joins import join_lookup


def compute_demand(trajectories: DataFrame, interval: int = 30) -> DataFrame:
    """Compute departure demand per run, origin, destination and window of ``interval`` seconds.

    A platoon is counted at its earliest row, even if it then has to wait. Its size is ``dn``
    vehicles, with a minimum of one. ``rate`` is in vehicles per second.
    """
    flow_keys = ["run_id", "orig", "dest"]
    t = col("t")
    return (
        trajectories.filter(
            all_not_null("name", "orig", "dest") & is_valid_reading("t")
        )
        .groupBy(*flow_keys, "name")
        .agg(F.min("t").alias("t"), greatest(F.max("dn"), lit(1)).alias("size"))
        .groupBy(*flow_keys, (t - t % interval).alias("interval_start"))
        .agg(count("*").alias("platoons"), F.sum("size").alias("vehicles"))
        .withColumn("rate", col("vehicles") / interval)
    )


def compute_origin_waiting_times(trajectories: DataFrame) -> DataFrame:
    """Compute how many vehicles waited to enter the network, and for how long, per run and origin.

    Waiting time is measured from a vehicle's first waiting row to its next row with a valid
    position. A waiting vehicle with no such row is counted as ``stranded``.
    """
    vehicle_keys = ["run_id", "orig", "name"]
    t = col("t")
    valid_rows = trajectories.filter(
        all_not_null("name", "orig") & is_valid_reading("t")
    )
    vehicles = valid_rows.groupBy(*vehicle_keys).agg(
        F.min(when(col("link") == WAITING, t)).alias("waiting_since")
    )
    waiting_times = (
        join_lookup(valid_rows.filter(is_valid_reading("x")), vehicles, vehicle_keys)
        .filter(t > col("waiting_since"))
        .groupBy(*vehicle_keys)
        .agg(F.min(t - col("waiting_since")).alias("wait"))
    )
    return (
        vehicles.join(waiting_times, vehicle_keys, "left")
        .groupBy("run_id", "orig")
        .agg(
            count("*").alias("vehicles"),
            count("waiting_since").alias("waited"),
            (count("waiting_since") - count("wait")).alias("stranded"),
            avg("wait").alias("mean_wait"),
            F.max("wait").alias("max_wait"),
        )
    )


def resample(
    trajectories: DataFrame, grid: TickGrid = TickGrid(), max_gap: int = 30
) -> DataFrame:
    """Resample each vehicle's link, position and speed onto the tick grid.

    A tick that was not ``observed`` is linearly interpolated between the adjacent observations, if
    they are on the same link and at most ``max_gap`` seconds apart. Observations with the same time
    are deduplicated by keeping the smallest by link, position and speed.
    """
    t, tick = col("t"), col("tick")
    is_valid = (
        all_not_null("name", "link") & is_valid_reading("x") & is_valid_reading("v")
    )
    # Only the first and last observation between two ticks are needed. This limits each window
    # partition (one vehicle and run) to a few hundred rows, regardless of the sampling rate.
    vehicle_window = Window.partitionBy("run_id", "name").orderBy("slot")
    time_buckets = (
        trajectories.filter(is_valid & t.between(0, grid.horizon + max_gap))
        .groupBy("run_id", "name", (t - t % grid.step).cast("int").alias("slot"))
        .agg(
            F.min(struct("t", "link", "x", "v")).alias("first"),
            min_by(struct("t", "link", "x", "v"), struct(-t, "link", "x", "v")).alias(
                "last"
            ),
        )
        .withColumn("next", lead("first").over(vehicle_window))
    )

    gap_seconds = col("next.t") - col("last.t")
    can_interpolate = (col("next.link") == col("last.link")) & (gap_seconds <= max_gap)
    last_tick = when(can_interpolate, ceil("next.t").cast("int") - 1).otherwise(
        col("slot")
    )
    is_observed = tick == col("first.t")

    def resample_field(field: str) -> Column:
        before = col(f"last.{field}")
        after = col(f"next.{field}")
        interpolated = before + (after - before) * (tick - col("last.t")) / gap_seconds
        return (
            when(is_observed, col(f"first.{field}"))
            .otherwise(interpolated)
            .alias(field)
        )

    return (
        time_buckets.withColumn(
            "tick", explode(sequence("slot", last_tick, lit(grid.step)))
        )
        .filter((is_observed | (tick > col("slot"))) & grid.spans(tick))
        .select(
            "run_id",
            "name",
            "tick",
            when(is_observed, col("first.link"))
            .otherwise(col("last.link"))
            .alias("link"),
            resample_field("x"),
            resample_field("v"),
            is_observed.alias("observed"),
        )
    )
