"""Per-vehicle streaming jobs that handle out-of-order and arbitrarily late events.

Except for the latest position, state is keyed by vehicle and second or minute. State rows therefore
do not grow with a vehicle's history, and a high-volume vehicle is distributed across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from roadtick.functions.clock import HOUR, add_seconds, seconds_between, window_start
from roadtick.functions.readings import all_not_null, null_if_invalid
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.fixes import MAX_GAP_SECONDS, has_valid_location
from roadtick.operators.messages import decode_events
from roadtick.schemas import EVENT_FIELDS, MESSAGE_ID
from roadtick.sources.stores import GroupedTable, KeyedTable
from roadtick.streaming.runner import Flow, StreamJob, upsert_job

_VEHICLE_HOUR = ["name", "hour_start"]
_TRIP_SUMS = ("events", "speed_sum", "speeds")


def latest_positions(messages: DataFrame, folder: str) -> StreamJob:
    """Track the latest event for each vehicle, breaking ties by highest partition and offset."""
    latest_event = max_by(struct(*EVENT_FIELDS), struct("time", *MESSAGE_ID))
    positions = (
        decode_events(messages, MESSAGE_ID)
        .filter(all_not_null("name", "time"))
        .groupBy("name")
        .agg(latest_event.alias("event"))
        .select("event.*")
    )
    return upsert_job(positions, folder, ["name"])


def sessionize_trips(messages: DataFrame, folder: str) -> StreamJob:
    """Sessionize each vehicle's events into trips, splitting on gaps of more than one minute.

    Events in the same clock minute always belong to one trip, so the stream keeps one partial
    aggregate per vehicle and minute. Each batch merges these into segments for the affected
    vehicle-hours, leaving only the merge across hour boundaries to be done on read. Session windows
    would require a watermark, which limits lateness.
    """
    updates = (
        decode_events(messages)
        .filter(all_not_null("name", "time"))
        .groupBy("name", window_start("time", MAX_GAP_SECONDS).alias("time"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            count("*").alias("events"),
            F.sum(null_if_invalid("speed")).alias("speed_sum"),
            count(null_if_invalid("speed")).alias("speeds"),
        )
        .withColumn("hour_start", window_start("time", HOUR))
    )
    spark = messages.sparkSession
    segment_schema = updates.drop("time").schema
    partials = KeyedTable(
        spark,
        f"{folder}/fragments",
        updates.schema,
        ["name", "time"],
        "time",
        hourly=True,
    )
    segments = GroupedTable(
        spark, f"{folder}/pieces", segment_schema, _VEHICLE_HOUR, "hour_start"
    )

    def upsert_batch(batch: DataFrame, batch_key: str) -> bool:
        written = partials.upsert(batch, batch_key)
        updated = partials.read_written(batch_key).select(*_VEHICLE_HOUR).distinct()
        current = partials.read_touched_hours(batch_key).join(
            updated, _VEHICLE_HOUR, "left_semi"
        )
        segments.upsert(_merge_intervals(current, _VEHICLE_HOUR), batch_key)
        return written

    flow = Flow("fragments", updates, upsert_batch, [partials, segments])
    return StreamJob(
        [flow], f"{folder}/checkpoint", lambda: _merge_across_hours(segments.read())
    )


def _merge_intervals(intervals: DataFrame, group_by: list[str]) -> DataFrame:
    """Merge time intervals that are at most one minute apart within each group."""
    window = Window.partitionBy(*group_by).orderBy("start_time")
    is_same_trip = (
        seconds_between(lag("end_time").over(window), "start_time") <= MAX_GAP_SECONDS
    )
    return (
        intervals.withColumn(
            "opened", when(~is_same_trip.eqNullSafe(True), col("start_time"))
        )
        .withColumn("start_time", F.max("opened").over(window))
        .groupBy(*group_by, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in _TRIP_SUMS),
        )
    )


def _merge_across_hours(segments: DataFrame) -> DataFrame:
    """Merge trip segments across hour boundaries.

    Only segments near a boundary are shuffled, at most two per vehicle-hour.
    """
    is_boundary = (seconds_between("hour_start", "start_time") < MAX_GAP_SECONDS) | (
        seconds_between("hour_start", "end_time") >= HOUR - MAX_GAP_SECONDS
    )
    complete_trips = segments.filter(~is_boundary).drop("hour_start")
    mean_speed = try_divide("speed_sum", "speeds").alias("mean_speed")
    trips = complete_trips.unionByName(
        _merge_intervals(segments.filter(is_boundary), ["name"])
    )
    return trips.select("name", "start_time", "end_time", "events", mean_speed)


def link_changes(
    messages: DataFrame, folder: str, step_seconds: int = TICK_SECONDS
) -> StreamJob:
    """Emit a row whenever a vehicle's link differs from its link exactly ``step_seconds`` earlier.

    Each event is exploded into an arrival at its own tick and a departure at the next. A change is
    emitted as soon as a tick has both, and duplicate events are merged before the shuffle.
    """
    arrival_and_departure = array(
        struct(col("time"), lit(True).alias("arrives")),
        struct(
            add_seconds("time", step_seconds).alias("time"), lit(False).alias("arrives")
        ),
    )
    changes = (
        decode_events(messages)
        .filter(has_valid_location())
        .select("name", "link", inline(arrival_and_departure))
        .groupBy("name", "time")
        .agg(
            collect_set(when(~col("arrives"), col("link"))).alias("from_link"),
            collect_set(when(col("arrives"), col("link"))).alias("to_link"),
        )
        .withColumn("from_link", explode("from_link"))
        .withColumn("to_link", explode("to_link"))
        .filter(col("from_link") != col("to_link"))
    )
    return upsert_job(changes, folder, changes.columns, "time")
