"""Streaming detection of stalled vehicles, with results corrected as late events arrive.

A late position fix can extend, merge or split a stall, so all fixes are retained. Each micro-batch
recomputes segments only for the affected vehicle-hours. Segments are merged across hour boundaries
on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lead,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import FloatType, LongType, StringType, TimestampType

from roadtick.functions.clock import HOUR, seconds_between, window_start
from roadtick.functions.readings import is_stationary
from roadtick.operators.fixes import MAX_GAP_SECONDS, is_valid_fix
from roadtick.operators.messages import decode_events
from roadtick.schemas import MESSAGE_ID, build_schema
from roadtick.sources.stores import GroupedTable, KeyedTable
from roadtick.streaming.runner import Flow, StreamJob
from roadtick.toolkit.sequences import (
    earliest,
    highest,
    aggregate_sessions,
    total,
    with_lag_lead,
)

_VEHICLE_HOUR = ["name", "hour_start"]

# A contiguous run of fixes within a vehicle-hour; ``standing_on`` is null while the vehicle moves.
_SEGMENT_SCHEMA = build_schema(
    name=LongType(),
    hour_start=TimestampType(),
    time=TimestampType(),
    end_time=TimestampType(),
    standing_on=StringType(),
    position=FloatType(),
    fixes=LongType(),
)


def detect_stalled_vehicles(
    messages: DataFrame, folder: str, min_seconds: int = 60
) -> StreamJob:
    """Detect intervals of at least ``min_seconds`` in which a vehicle stays stationary on one link.

    Fixes are deduplicated by vehicle and time, keeping the lowest partition and offset.
    """
    reading = struct(
        when(is_stationary(), col("link")).alias("standing_on"), "position"
    )
    fix_updates = (
        decode_events(messages, MESSAGE_ID)
        .filter(is_valid_fix())
        .groupBy("name", "time")
        .agg(min_by(reading, struct(*MESSAGE_ID)).alias("reading"))
        .select(
            "name", "time", window_start("time", HOUR).alias("hour_start"), "reading.*"
        )
    )
    spark = messages.sparkSession
    fixes = KeyedTable(
        spark,
        f"{folder}/fixes",
        fix_updates.schema,
        ["name", "time"],
        "time",
        hourly=True,
    )
    segments = GroupedTable(
        spark, f"{folder}/pieces", _SEGMENT_SCHEMA, _VEHICLE_HOUR, "hour_start"
    )

    def upsert_batch(batch: DataFrame, batch_key: str) -> bool:
        written = fixes.upsert(batch, batch_key)
        updated = fixes.read_written(batch_key).select(*_VEHICLE_HOUR).distinct()
        current = fixes.read_touched_hours(batch_key).join(
            updated, _VEHICLE_HOUR, "left_semi"
        )
        segments.upsert(_split_into_segments(current, min_seconds), batch_key)
        return written

    flow = Flow("fixes", fix_updates, upsert_batch, [fixes, segments])
    return StreamJob(
        [flow],
        f"{folder}/checkpoint",
        lambda: _merge_segments(segments.read(), min_seconds),
    )


def _split_into_segments(fixes: DataFrame, min_seconds: int) -> DataFrame:
    """Split each vehicle-hour into segments and keep the stalls of at least ``min_seconds``.

    The first and last segments are always kept because they may extend into an adjacent hour.
    """
    window = Window.partitionBy(*_VEHICLE_HOUR).orderBy("time")

    def lag(column: str) -> Column:
        return F.lag(column).over(window)

    is_continuation = lag("standing_on").eqNullSafe(col("standing_on")) & (
        seconds_between(lag("time"), "time") <= MAX_GAP_SECONDS
    )
    is_boundary = lag("time").isNull() | lead("time").over(window).isNull()
    segment_start = when(~is_continuation.eqNullSafe(True), col("time"))
    segments = (
        fixes.withColumns({"opened": segment_start, "at_border": is_boundary})
        .withColumn("start", F.max("opened").over(window))
        .groupBy(*_VEHICLE_HOUR, "start", "standing_on")
        .agg(
            F.max("time").alias("end_time"),
            min_by("position", "time").alias("position"),
            count("*").alias("fixes"),
            bool_or("at_border").alias("at_border"),
        )
        .withColumnRenamed("start", "time")
    )
    is_stall = isnotnull("standing_on") & (
        seconds_between("time", "end_time") >= min_seconds
    )
    return segments.filter(col("at_border") | is_stall)


def _merge_segments(segments: DataFrame, min_seconds: int) -> DataFrame:
    lagged = with_lag_lead(
        segments, "name", HOUR + MAX_GAP_SECONDS, previous=["end_time", "standing_on"]
    )
    is_continuation = (
        (col("previous_end_time") < col("hour_start"))
        & (seconds_between("previous_end_time", "time") <= MAX_GAP_SECONDS)
        & (col("previous_standing_on") == col("standing_on"))
    )
    stalls = aggregate_sessions(
        lagged.filter(isnotnull("standing_on")),
        "name",
        opens=~is_continuation.eqNullSafe(True),
        end_time=highest(col("end_time")),
        place=earliest(struct(col("standing_on").alias("link"), "position")),
        fixes=total(col("fixes")),
    )
    return stalls.filter(
        seconds_between("start_time", "end_time") >= min_seconds
    ).select("name", "start_time", "end_time", "place.value.*", "fixes")
