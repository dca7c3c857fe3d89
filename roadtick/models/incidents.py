"""Detect blocked roads and breakdowns, distinguishing them from signal queues and congestion.

Even in a long signal queue, every vehicle advances at least once per cycle, so detection looks for
standstills longer than the downstream signal's cycle. Those that overlap in time on a link are
merged into a blockage. A blockage is an incident only if its root cause is on that link: the front
vehicle has a clear road ahead and is not held by spillback from a full downstream link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from roadtick.functions.clock import MINUTE, seconds_between, window_index
from roadtick.functions.readings import is_stationary
from roadtick.operators.diagrams import map_segments, with_map_position
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.fixes import with_adjacent_fixes
from roadtick.operators.roads import join_roads
from roadtick.operators.signals import select_signal_plans
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.sequences import (
    earliest,
    highest,
    count_if,
    lowest,
    aggregate_sessions,
    with_lag_lead,
)
from roadtick.workspace import materialise

# Maximum distance at which a vehicle is adjacent to a stop line, a link entry or another vehicle.
_PROXIMITY_METRES = 40.0


def detect_incidents(
    fixes: DataFrame, links: DataFrame, nodes: DataFrame, min_seconds: int = 60
) -> DataFrame:
    """Return one row per incident, with its location, ``start_time`` and ``end_time``.

    The location is the ``link``, the front vehicle's ``position`` on it, and map coordinates.
    ``vehicles`` counts those stopped for at least ``min_seconds`` and longer than a signal cycle.
    ``kind`` is ``breakdown`` for a single vehicle, and ``blocked_road`` if others queued behind it.
    """
    standstills_df = materialise(
        _find_long_standstills(fixes, links, nodes, min_seconds), "standstills"
    )
    blockages_df = _merge_standstills(_flag_root_causes(standstills_df)).filter(
        "front.is_cause"
    )
    kind = when(col("vehicles") > 1, "blocked_road").otherwise("breakdown")
    incidents_df = blockages_df.withColumns(
        {"position": col("front.position"), "kind": kind}
    )
    return with_map_position(
        incidents_df, map_segments(links, nodes), how="left"
    ).select("link", "position", "x", "y", "start_time", "end_time", "kind", "vehicles")


def _find_long_standstills(
    fixes: DataFrame, links: DataFrame, nodes: DataFrame, min_seconds: int
) -> DataFrame:
    """Return on-road standstills of at least ``min_seconds`` that exceed any signal cycle ahead."""
    lagged_df = with_adjacent_fixes(fixes, previous=["link", "speed", "position"])
    continues_standstill = is_stationary("previous_speed") & (
        col("previous_link") == col("link")
    )
    # Two consecutive reports confirm a position, which filters out one-off jumps.
    confirmed_position = when(
        F.abs(col("position") - col("previous_position")) < 1, col("position")
    )
    sessions_df = aggregate_sessions(
        lagged_df.filter(is_stationary()),
        "name",
        opens=~continues_standstill.eqNullSafe(True),
        end_time=highest(col("time")),
        link=highest(col("link")),
        confirmed=earliest(confirmed_position),
        reported=earliest(col("position")),
        fixes=count_if(),
        hemmed_in=count_if(col("spacing").between(0, _PROXIMITY_METRES)),
    )
    duration_seconds = seconds_between("start_time", "end_time")
    cycles_df = select_signal_plans(nodes).select(
        col("node").alias("to_node"), "cycle_seconds"
    )
    long_sessions_df = sessions_df.filter(duration_seconds >= min_seconds)
    enriched_df = join_roads(
        long_sessions_df, links, "from_node", "to_node", "length_m"
    )
    return (
        join_lookup(enriched_df, cycles_df, "to_node", "left")
        .filter(duration_seconds > coalesce("cycle_seconds", lit(0)))
        .withColumn(
            "position", coalesce("confirmed.value", "reported.value").cast("double")
        )
        .withColumn("clear_ahead", 2 * col("hemmed_in") <= col("fixes"))
        .drop("confirmed", "reported", "fixes", "hemmed_in", "cycle_seconds")
    )


def _flag_root_causes(standstills: DataFrame) -> DataFrame:
    """Add ``is_cause``, true if neither a vehicle ahead nor spillback explains the stop."""
    minutes = sequence(
        window_index("start_time", MINUTE), window_index("end_time", MINUTE)
    )
    blocked_exits_df = (
        standstills.filter(col("position") <= _PROXIMITY_METRES)
        .withColumn("minute", explode(minutes))
        .groupBy(col("from_node").alias("to_node"), "minute")
        .agg(F.min("start_time").alias("exit_full_since"))
        # Spark's size estimate ignores the explode, so force a sort-merge join over a broadcast.
        .hint("merge")
    )
    keyed_df = standstills.withColumn("minute", window_index("start_time", MINUTE))
    at_stop_line = col("length_m") - col("position") <= _PROXIMITY_METRES
    is_spillback = at_stop_line & (col("exit_full_since") < col("start_time"))
    return join_lookup(
        keyed_df, blocked_exits_df, ["to_node", "minute"], "left"
    ).withColumn("is_cause", col("clear_ahead") & ~is_spillback.eqNullSafe(True))


def _merge_standstills(standstills: DataFrame) -> DataFrame:
    """Merge a link's standstills that cover the same or adjacent ticks."""
    first_tick = window_index("start_time", TICK_SECONDS)
    ticks = explode(sequence(first_tick, window_index("end_time", TICK_SECONDS)))
    measures = {
        "first_time": lowest(col("start_time")),
        "last_time": highest(col("end_time")),
        "vehicles": count_if(col("tick") == first_tick),
        "front": highest(struct("is_cause", "position")),
    }
    blocked_ticks_df = (
        standstills.withColumn("tick", ticks)
        .groupBy("link", timestamp_seconds(col("tick") * TICK_SECONDS).alias("time"))
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
    )
    merged_df = aggregate_sessions(
        with_lag_lead(blocked_ticks_df, "link", TICK_SECONDS, previous=["time"]),
        "link",
        opens=isnull("previous_time"),
        **{
            name: measure._replace(value=col(name))
            for name, measure in measures.items()
        },
    )
    return merged_df.withColumns(
        {"start_time": col("first_time"), "end_time": col("last_time")}
    )
