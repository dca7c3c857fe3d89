"""Queue lengths, delays and demand-based green splits at traffic signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    try_add,
    try_divide,
    when,
)

from roadtick.functions.clock import FIVE_MINUTES, HOUR, seconds_between, window_start
from roadtick.functions.readings import is_stationary
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.moves import link_changes
from roadtick.toolkit.joins import join_lookup

_MIN_GREEN_SECONDS = 5

# Fixes further apart than this do not show when or whether a vehicle crossed.
_MAX_CROSSING_SECONDS = 10


def select_signal_approaches(links: DataFrame, *columns: str) -> DataFrame:
    """Return each ``link`` that ends at a signal, with the given columns."""
    return links.filter(isnotnull("signal_group")).select("link", *columns)


def select_signal_plans(nodes: DataFrame) -> DataFrame:
    """Return ``green_seconds`` and ``cycle_seconds`` for nodes with a positive cycle length."""
    cycle_seconds = aggregate(
        array_compact("green_seconds"), lit(0).cast("long"), try_add
    )
    plans = nodes.select("node", "green_seconds", cycle_seconds.alias("cycle_seconds"))
    return plans.filter(col("cycle_seconds") > 0)


def compute_queue_lengths(fixes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute queue lengths in vehicles and metres per signal approach and five-minute window."""
    queue_snapshots = fixes.groupBy("link", "time").agg(
        count_if(is_stationary()).alias("queued"),
        F.min(when(is_stationary(), col("position"))).alias("tail"),
    )
    return (
        join_lookup(
            queue_snapshots, select_signal_approaches(links, "length_m"), "link"
        )
        .groupBy("link", window_start("time", FIVE_MINUTES).alias("window_start"))
        .agg(
            count("*").alias("instants"),
            F.max("queued").alias("max_queued"),
            avg("queued").alias("mean_queued"),
            F.max(greatest(col("length_m") - col("tail"), lit(0.0))).alias("max_reach"),
        )
    )


def compute_junction_delay(
    fixes: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute stopped delay and green share per signal phase and hour."""
    link_phases = select_signal_approaches(
        links, "to_node", "signal_group"
    ).withColumnRenamed("to_node", "node")
    phase_delays = (
        join_lookup(fixes, link_phases, "link")
        .groupBy("node", "signal_group", window_start("time", HOUR).alias("hour_start"))
        .agg(
            count_distinct("name").alias("vehicles"),
            (TICK_SECONDS * count_if(is_stationary())).alias("standing_seconds"),
        )
    )
    return join_lookup(phase_delays, select_signal_plans(nodes), "node", "left").select(
        *phase_delays.columns,
        (col("standing_seconds") / col("vehicles")).alias("delay_per_vehicle"),
        (get("green_seconds", "signal_group") / col("cycle_seconds")).alias(
            "green_share"
        ),
    )


def propose_green_splits(
    fixes: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return ``planned_green`` and ``proposed_green`` per signal phase, preserving cycle length.

    Each phase gets a minimum green time. The rest of the cycle is allocated in proportion to
    ``critical_load``, the maximum crossings per lane among the phase's approaches. Signals without
    traffic keep their existing plan.
    """
    join_keys = ["node", "phase"]
    is_valid_plan = forall("green_seconds", lambda seconds: seconds > 0)
    plans = nodes.filter(is_valid_plan).select(
        "node", posexplode("green_seconds").alias("phase", "planned_green")
    )
    phase_loads = plans.join(
        _compute_critical_loads(fixes, links), join_keys, "left"
    ).fillna({"critical_load": 0.0})

    node_window = Window.partitionBy("node")
    critical_load = col("critical_load")
    planned_green = col("planned_green")
    min_green = least(planned_green, lit(_MIN_GREEN_SECONDS))
    load_share = try_divide(critical_load, F.sum(critical_load).over(node_window))
    proposed_green = min_green + load_share * F.sum(planned_green - min_green).over(
        node_window
    )
    return phase_loads.withColumn(
        "proposed_green", coalesce(proposed_green, planned_green)
    )


def _compute_critical_loads(fixes: DataFrame, links: DataFrame) -> DataFrame:
    is_within_max_gap = (
        seconds_between("previous_time", "time") <= _MAX_CROSSING_SECONDS
    )
    turn_counts = (
        link_changes(fixes)
        .filter(is_within_max_gap)
        .groupBy("previous_link", "link")
        .count()
    )
    turns_with_node = join_lookup(
        turn_counts, links.select("link", col("from_node").alias("node")), "link"
    )
    approaches = select_signal_approaches(links, "to_node", "signal_group", "lanes")
    return (
        turns_with_node.groupBy("previous_link", "node")
        .agg(F.sum("count").alias("crossings"))
        .join(
            approaches.toDF("previous_link", "node", "phase", "lanes"),
            ["previous_link", "node"],
        )
        .groupBy("node", "phase")
        .agg(F.max(col("crossings") / greatest("lanes", lit(1))).alias("critical_load"))
    )
