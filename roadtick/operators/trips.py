"""Sessionise vehicle fixes into trips and link visits.

A trip is a vehicle's time-ordered fixes, split at gaps longer than a minute. A visit is a sequence
of consecutive fixes on the same link within a trip.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from roadtick.functions.clock import (
    HOUR,
    add_seconds,
    seconds_between,
    window_index,
    window_start,
)
from roadtick.functions.readings import is_stationary
from roadtick.operators.fixes import MAX_GAP_SECONDS, with_adjacent_fixes
from roadtick.toolkit.percentiles import percentile_columns, build_cumulative_histogram
from roadtick.toolkit.ranking import with_share
from roadtick.toolkit.sequences import (
    HOUR_NUMBER,
    Measure,
    earliest,
    highest,
    collect_in_time_order,
    aggregate_sessions,
)

_ENDPOINT_COLUMNS = ("origin", "destination")
_TRIP_SUM_COLUMNS = ("fixes", "visits", "stops", "speed_sum", "distance")
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def is_trip_start() -> Column:
    """Return whether a fix starts a trip. Requires the ``previous_link`` column."""
    return isnull("previous_link")


def is_visit_start() -> Column:
    """Return whether a fix starts a visit. Requires the ``previous_link`` column."""
    return ~col("link").eqNullSafe(col("previous_link"))


def summarise_trips(fixes: DataFrame, **measures: Measure) -> DataFrame:
    """Return each trip's ``name``, ``start_time``, ``end_time``, endpoints and the given measures.

    ``origin`` and ``destination`` each take their first non-null value in the trip.
    """
    trips = aggregate_sessions(
        with_adjacent_fixes(fixes, previous=["link"]),
        "name",
        is_trip_start(),
        end_time=highest(col("time")),
        **{endpoint: earliest(col(endpoint)) for endpoint in _ENDPOINT_COLUMNS},
        **measures,
    )
    return trips.withColumns(
        {endpoint: col(endpoint)["value"] for endpoint in _ENDPOINT_COLUMNS}
    )


def build_vehicle_trips(fixes: DataFrame) -> DataFrame:
    """Return each trip's endpoints, time range, observed distance, mean speed and stop count.

    Trips and visits are first aggregated per vehicle and hour. One more shuffle, of a few rows per
    trip, then merges those that cross an hour boundary.
    """
    running_window = (
        Window.partitionBy("name", "whole")
        .orderBy("start_time")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    forward_filled = {
        session: F.max(session).over(running_window) for session in ("trip", "visit")
    }
    partial_trips = _build_partial_trips(fixes).withColumns(forward_filled)
    visits = _merge_partial_trips(partial_trips, "name", "whole", "trip", "visit")
    trips = _merge_partial_trips(
        _finalise_visits(visits, lit(True)), "name", "whole", "trip"
    )
    return trips.select(
        "name",
        "start_time",
        "end_time",
        *(col(endpoint)["value"].alias(endpoint) for endpoint in _ENDPOINT_COLUMNS),
        "fixes",
        "visits",
        "distance",
        (col("speed_sum") / col("fixes")).alias("mean_speed"),
        "stops",
    )


def _build_partial_trips(fixes: DataFrame) -> DataFrame:
    """Aggregate per trip and hour, with a separate row for a visit that may continue past the hour.

    ``trip`` and ``visit`` hold the session start times, or null if they began in an earlier hour.
    ``whole`` is set for trips known to start and end within the hour.
    """
    hour_window = Window.partitionBy("name", HOUR_NUMBER)
    running_window = hour_window.orderBy("time").rowsBetween(*_CUMULATIVE_FRAME)
    session_starts = {
        session: F.max(when(is_start, col("time"))).over(running_window)
        for session, is_start in (
            ("trip", is_trip_start()),
            ("visit", is_visit_start()),
        )
    }
    # Include the string columns in the grouping keys so Spark can use hash aggregation.
    segments = (
        with_adjacent_fixes(fixes, previous=["link", "speed"])
        .withColumns(session_starts)
        .groupBy("name", HOUR_NUMBER, "trip", "visit", *_ENDPOINT_COLUMNS)
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.min("position").cast("double").alias("nearest"),
            F.max("position").cast("double").alias("farthest"),
            count("*").alias("fixes"),
            count_if(is_visit_start()).alias("visits"),
            count_if(is_stationary() & ~is_stationary("previous_speed")).alias("stops"),
            F.sum("speed").alias("speed_sum"),
            lit(0.0).alias("distance"),
        )
    )
    endpoint_structs = {
        endpoint: when(
            isnotnull(endpoint), struct("start_time", col(endpoint).alias("value"))
        )
        for endpoint in _ENDPOINT_COLUMNS
    }
    visits = _merge_partial_trips(
        segments.withColumns(endpoint_structs), "name", HOUR_NUMBER, "trip", "visit"
    )
    # An hour's last trip and visit are also closed, unless a fix in the next hour can extend them.
    timeout_hour = window_index(add_seconds("end_time", MAX_GAP_SECONDS), HOUR)
    times_out_in_hour = F.max(timeout_hour).over(hour_window) == col(HOUR_NUMBER)
    is_closed = {
        s: times_out_in_hour | (col(s) < F.max(s).over(hour_window))
        for s in session_starts
    }
    visits = visits.withColumns(
        {f"{s}_is_over": isnotnull(s) & is_closed[s] for s in session_starts}
    )
    partial_trips = _finalise_visits(visits, col("visit_is_over")).withColumns(
        {
            "whole": when(col("trip_is_over"), col("trip")),
            "visit": when(~col("visit_is_over"), col("visit")),
        }
    )
    return _merge_partial_trips(
        partial_trips, "name", HOUR_NUMBER, "trip", "visit", "whole"
    )


def _merge_partial_trips(partial_trips: DataFrame, *group_keys: str) -> DataFrame:
    return partial_trips.groupBy(*group_keys).agg(
        *(
            F.min(name).alias(name)
            for name in ("start_time", "nearest", *_ENDPOINT_COLUMNS)
        ),
        *(F.max(name).alias(name) for name in ("end_time", "farthest")),
        *(F.sum(name).alias(name) for name in _TRIP_SUM_COLUMNS),
    )


def _finalise_visits(visits: DataFrame, is_complete: Column) -> DataFrame:
    """Add each complete visit's position range to ``distance`` and clear its position bounds."""
    position_range = when(is_complete, col("farthest") - col("nearest"))
    bounds = {
        name: when(is_complete, None).otherwise(col(name))
        for name in ("nearest", "farthest")
    }
    return visits.withColumns(
        bounds | {"distance": col("distance") + zeroifnull(position_range)}
    )


def build_origin_destination_matrix(fixes: DataFrame) -> DataFrame:
    """Compute trip and vehicle counts and durations per origin, destination and departure hour."""
    duration = seconds_between("start_time", "end_time")
    return (
        summarise_trips(fixes)
        .groupBy(
            *_ENDPOINT_COLUMNS, window_start("start_time", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("trips"),
            count_distinct("name").alias("vehicles"),
            avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def popular_routes(fixes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most used routes per origin-destination pair, with their trip shares."""
    trips = summarise_trips(
        fixes, visits=collect_in_time_order(when(is_visit_start(), col("link")))
    )
    route_counts = (
        trips.dropna(subset=list(_ENDPOINT_COLUMNS))
        .groupBy(*_ENDPOINT_COLUMNS, array_join("visits.value", ">").alias("route"))
        .agg(count("*").alias("trips"))
    )
    rank_window = Window.partitionBy(*_ENDPOINT_COLUMNS).orderBy(desc("trips"), "route")
    ranked = route_counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    top_routes = ranked.select(
        *_ENDPOINT_COLUMNS, col("place").cast("long").alias("place"), "route", "trips"
    )
    return with_share(top_routes, "trips", _ENDPOINT_COLUMNS, among=route_counts)


def compute_link_travel_times(fixes: DataFrame) -> DataFrame:
    """Compute travel times per link and hour, measured from entering a link to entering the next.

    A trip's first and last visits are excluded because they may cover only part of a link.
    """
    is_link_exit = col("next_link") != col("link")
    visits = aggregate_sessions(
        with_adjacent_fixes(fixes, previous=["link"], following=["link", "time"]),
        "name",
        is_visit_start(),
        link=highest(col("link")),
        first_of_trip=highest(is_trip_start()),
        left_at=highest(when(is_link_exit, col("next_time"))),
    )
    traversals = visits.filter(~col("first_of_trip") & isnotnull("left_at")).select(
        "link",
        window_start("start_time", HOUR).alias("hour_start"),
        seconds_between("start_time", "left_at").alias("seconds"),
    )
    group_keys = ["link", "hour_start"]
    total_seconds = F.sum(col("seconds") * col("frequency"))
    return (
        build_cumulative_histogram(traversals, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("traversals"),
            (total_seconds / F.sum("frequency")).alias("mean_seconds"),
            *percentile_columns(
                "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95}
            ),
        )
    )
