"""Streaming link statistics with different policies for late and duplicate events.

Every job pre-aggregates before the shuffle and writes only the keys that a micro-batch changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    isnotnull,
    try_divide,
    window,
)
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from roadtick.functions.clock import MINUTE, seconds_between, window_start
from roadtick.functions.readings import CONGESTED_RATIO, all_not_null, null_if_invalid
from roadtick.operators.link_stats import link_stats, link_stats_aggregates
from roadtick.operators.link_traffic import select_speed_readings
from roadtick.operators.messages import decode_events
from roadtick.operators.roads import join_roads
from roadtick.schemas import LINK_STATS, LINK_STATS_KEY, MESSAGE_ID, build_schema
from roadtick.sources.stores import AppendTable, KeyedTable
from roadtick.streaming.runner import Flow, StreamJob, upsert_job
from roadtick.toolkit.joins import join_lookup

_INCREMENT_SCHEMA = build_schema(
    time=TimestampType(),
    link=StringType(),
    vcount=LongType(),
    speed_sum=DoubleType(),
    speeds=LongType(),
)


def apply_watermark(events: DataFrame, lateness: str) -> DataFrame:
    """Drop events with a null ``time`` and set an event-time watermark delayed by ``lateness``."""
    return events.filter(isnotnull("time")).withWatermark("time", lateness)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation merges
    them before the shuffle. In a streaming query, ``current_timestamp`` is the batch timestamp.
    """
    flagged = (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    )
    return flagged.filter("_is_new").drop("_is_new")


def running_stats(messages: DataFrame, folder: str) -> StreamJob:
    """Compute link statistics without a watermark and print each batch's updated rows."""
    stats = link_stats(decode_events(messages))
    return upsert_job(stats, folder, LINK_STATS_KEY, "time", title="Link statistics")


def bounded_stats(
    messages: DataFrame, folder: str, lateness: str = "10 minutes"
) -> StreamJob:
    """Compute link statistics with bounded state; results behind the watermark are final."""
    stats = link_stats(apply_watermark(decode_events(messages), lateness))
    return upsert_job(stats, folder, LINK_STATS_KEY, "time")


def deduplicated_stats(messages: DataFrame, folder: str) -> StreamJob:
    """Compute link statistics over events deduplicated on all fields, with no time limit.

    Each batch appends partial aggregates of its new events to a table; they are merged on read.
    """
    increments = AppendTable(
        messages.sparkSession, f"{folder}/increments", _INCREMENT_SCHEMA, "time"
    )

    def append_batch(new_events: DataFrame, batch_key: str) -> bool:
        speed_aggs = F.sum("speed").alias("speed_sum"), count("speed").alias("speeds")
        return increments.append(link_stats(new_events, *speed_aggs), batch_key)

    def read_stats() -> DataFrame:
        vspeed = try_divide(F.sum("speed_sum"), F.sum("speeds"))
        grouped = increments.read().groupBy(*LINK_STATS_KEY)
        return grouped.agg(F.sum("vcount").alias("vcount"), vspeed.alias("vspeed"))

    flow = Flow(
        "increments",
        deduplicate_stream(decode_events(messages)),
        append_batch,
        [increments],
    )
    return StreamJob([flow], f"{folder}/checkpoint", read_stats)


def timely_stats(
    messages: DataFrame, folder: str, max_delay_seconds: float = 120
) -> StreamJob:
    """Compute link statistics over events that reached the broker within ``max_delay_seconds``.

    Late events are routed to a side table and counted per key in the ``late_events`` column.
    """
    spark = messages.sparkSession
    events = decode_events(messages, [*MESSAGE_ID, "broker_time"]).filter(
        isnotnull("time")
    )
    is_late = seconds_between("time", "broker_time") > max_delay_seconds
    stats = KeyedTable(
        spark, f"{folder}/link_stats", LINK_STATS, LINK_STATS_KEY, "time"
    )
    late = AppendTable(spark, f"{folder}/late_events", events.schema, "time")

    def read_stats() -> DataFrame:
        late_counts = (
            late.read().groupBy(*LINK_STATS_KEY).agg(count("*").alias("late_events"))
        )
        joined = join_lookup(stats.read(), late_counts, LINK_STATS_KEY, "left")
        return joined.fillna({"late_events": 0})

    updates = events.groupBy(*LINK_STATS_KEY).agg(
        *link_stats_aggregates(counted=~is_late)
    )
    flows = [
        Flow("link_stats", updates, stats.upsert, [stats]),
        Flow("late_events", events.filter(is_late), late.append, [late]),
    ]
    return StreamJob(flows, f"{folder}/checkpoint", read_stats)


def sliding_stats(
    messages: DataFrame,
    folder: str,
    duration: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamJob:
    """Compute the vehicle count and the mean and max valid speed per link over sliding windows."""
    windowed_stats = (
        decode_events(messages)
        .filter(all_not_null("time", "link"))
        .groupBy(window("time", duration, slide)["start"].alias("window_start"), "link")
        .agg(
            count("name").alias("vcount"),
            avg(null_if_invalid("speed")).alias("mean_speed"),
            F.max(null_if_invalid("speed")).cast("double").alias("max_speed"),
        )
    )
    return upsert_job(windowed_stats, folder, ["window_start", "link"], "window_start")


def detect_congestion(
    messages: DataFrame, links: DataFrame, folder: str, min_readings: int = 5
) -> StreamJob:
    """Detect congested roads in one-minute windows with at least ``min_readings`` speed readings.

    Every window with enough readings is stored, so later events can also clear an alert.
    """
    stats = (
        select_speed_readings(decode_events(messages))
        .groupBy("link", window_start("time", MINUTE).alias("minute_start"))
        .agg(count("*").alias("readings"), avg("speed").alias("mean_speed"))
        .filter(col("readings") >= min_readings)
    )
    speed_ratios = join_roads(stats, links, "free_flow_speed").select(
        *stats.columns,
        (col("mean_speed") / col("free_flow_speed")).alias("speed_ratio"),
    )
    return upsert_job(
        speed_ratios,
        folder,
        ["link", "minute_start"],
        "minute_start",
        view=lambda df: df.filter(col("speed_ratio") < CONGESTED_RATIO),
    )
