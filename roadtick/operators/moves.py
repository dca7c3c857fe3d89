"""Analyse moves: a vehicle's movement between two consecutive fixes of a trip."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
)

from roadtick.functions.clock import HOUR, seconds_between, window_start
from roadtick.operators.fixes import with_adjacent_fixes
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_share

# Upper bound on road vehicle speed, in metres per second.
MAX_PLAUSIBLE_SPEED = 50.0


def moves(fixes: DataFrame) -> DataFrame:
    """Add the ``previous_`` time, link and position to each fix, dropping each trip's first fix."""
    lagged_fixes = with_adjacent_fixes(fixes, previous=["time", "link", "position"])
    return lagged_fixes.filter(isnotnull("previous_link"))


def link_changes(fixes: DataFrame) -> DataFrame:
    """Return the moves that start and end on different links."""
    return moves(fixes).filter(col("link") != col("previous_link"))


def _with_junctions(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the end node of ``previous_link`` and start node of ``link``; null for unknown links."""
    exits = links.select(
        col("link").alias("previous_link"), col("to_node").alias("left_at")
    )
    entries = links.select("link", col("from_node").alias("entered_at"))
    return join_lookup(
        join_lookup(df, exits, "previous_link", "left"), entries, "link", "left"
    )


def find_implausible_moves(
    fixes: DataFrame, links: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Return moves flagged with a ``fault`` of ``backwards``, ``too_fast`` or ``disconnected``."""
    is_same_link = col("link") == col("previous_link")
    displacement = col("position").cast("double") - col("previous_position")
    same_link_fault = when(displacement < 0, "backwards").when(
        displacement > max_speed * seconds_between("previous_time", "time"), "too_fast"
    )
    # Filter out valid same-link moves, which are nearly all rows, before joining to the links.
    candidates = moves(fixes).filter(~is_same_link | same_link_fault.isNotNull())
    fault = when(is_same_link, same_link_fault).when(
        col("left_at") != col("entered_at"), "disconnected"
    )
    return (
        _with_junctions(candidates, links)
        .select(
            "name",
            "time",
            "link",
            "previous_time",
            "previous_link",
            fault.alias("fault"),
        )
        .dropna(subset="fault")
    )


def count_turning_movements(fixes: DataFrame, links: DataFrame) -> DataFrame:
    """Count turns per junction and hour, with each turn's share of its incoming link's traffic."""
    hour_start = window_start("time", HOUR).alias("hour_start")
    transition_counts = (
        link_changes(fixes)
        .groupBy("previous_link", "link", hour_start)
        .agg(count("*").alias("turns"))
    )
    turns = (
        _with_junctions(transition_counts, links)
        .filter(col("left_at") == col("entered_at"))
        .select("previous_link", "link", "hour_start", "left_at", "turns")
        .toDF("from_link", "to_link", "hour_start", "node", "turns")
    )
    return with_share(turns, "turns", ["from_link", "hour_start"], among=turns)


def rank_vehicles_by_distance(
    fixes: DataFrame, links: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top vehicles by distance driven, with ``distance``, ``moves`` and ``place``.

    A link change contributes the remaining length of the previous link, if known, plus the position
    on the new link. A backward move contributes zero.
    """
    position = col("position").cast("double")
    zero = lit(0.0)
    move_distance = when(
        col("link") == col("previous_link"),
        greatest(position - col("previous_position"), zero),
    ).otherwise(position + greatest(col("length_m") - col("previous_position"), zero))

    link_lengths = links.select(col("link").alias("previous_link"), "length_m")
    sort_order = (desc("distance"), asc("name"))
    return (
        join_lookup(moves(fixes), link_lengths, "previous_link", "left")
        .groupBy("name")
        .agg(F.sum(move_distance).alias("distance"), count("*").alias("moves"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn(
            "place", row_number().over(Window.orderBy(*sort_order)).cast("long")
        )
    )
