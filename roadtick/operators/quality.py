"""Data quality reports for the stored history and the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    min_by,
    to_date,
    when,
)

from roadtick.functions.clock import HOUR, seconds_between, window_start
from roadtick.functions.readings import all_not_null, null_if_invalid, nan_to_null
from roadtick.operators.messages import decode_events
from roadtick.schemas import MESSAGE_ID
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_running_aggregate
from roadtick.workspace import materialise

OFFSETS_PER_TASK = 2**16


def build_history_quality_report(history: DataFrame, links: DataFrame) -> DataFrame:
    """Count incomplete, invalid, unknown-link and duplicate events per storage date.

    An event is a duplicate if a record with a lower ``record_id``, stored on any date, has the same
    vehicle and time.
    """
    dated_history = history.withColumn("stored_date", to_date("stored_at"))
    per_link = dated_history.groupBy("stored_date", "link").agg(
        count("*").alias("events"),
        count_if(isnull("name")).alias("no_name"),
        count_if(isnull("time")).alias("no_time"),
        count_if(isnull("link")).alias("no_link"),
        count_if(null_if_invalid("position").isNull()).alias("bad_position"),
        count_if(null_if_invalid("speed").isNull()).alias("bad_speed"),
        count_if(all_not_null("name", "time")).alias("identified"),
    )
    known_links = links.select("link", lit(True).alias("mapped"))
    error_counts = join_lookup(per_link, known_links, "link", "left").withColumn(
        "unknown_link",
        when(isnull("mapped"), col("events") - col("no_link")).otherwise(0),
    )
    deduplicated = (
        dated_history.filter(all_not_null("name", "time"))
        .groupBy("name", "time")
        .agg(min_by("stored_date", "record_id").alias("stored_date"))
        .select("stored_date", lit(True).alias("original"))
    )

    error_columns = (
        "no_name",
        "no_time",
        "no_link",
        "unknown_link",
        "bad_position",
        "bad_speed",
    )
    return (
        error_counts.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("stored_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", *error_columns)),
            (F.sum("identified") - count("original")).alias("repeated"),
        )
    )


def compute_delivery_delay(
    messages: DataFrame, offsets_per_task: int = OFFSETS_PER_TASK
) -> DataFrame:
    """Compute delivery delay and out-of-order counts per topic partition and arrival hour.

    A message is out of order if a lower offset in its partition has a later event time.
    """
    arrival_columns = [*MESSAGE_ID, "broker_time"]
    # The running maximum reads its input twice, so materialise it to parse the payloads only once.
    arrivals = materialise(
        decode_events(messages, arrival_columns).select(*arrival_columns, "time"),
        "arrivals",
    )
    offset_bucket = floor(col("topic_offset") / offsets_per_task)
    with_running_max = with_running_aggregate(
        arrivals, "max", "time", ["topic_partition"], "topic_offset", offset_bucket
    )
    delay = seconds_between("time", "broker_time")
    hour_start = window_start("broker_time", HOUR).alias("hour_start")
    return with_running_max.groupBy("topic_partition", hour_start).agg(
        count("*").alias("messages"),
        count_if(isnull("time")).alias("untimed"),
        avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        count_if(col("time") < col("time_before")).alias("out_of_order"),
    )


def summarise_store_contents(history: DataFrame, stats: DataFrame) -> DataFrame:
    """Summarise the history and statistics tables per hour and link.

    ``events`` counts history rows, ``stat_rows`` counts statistics rows, ``observations`` sums
    ``vcount`` and ``max_vspeed`` is the maximum ``vspeed``. Null hours and links are kept as
    grouping keys.
    """
    combined = history.select("time", "link").unionByName(
        stats, allowMissingColumns=True
    )
    return combined.groupBy(window_start("time", HOUR).alias("hour_start"), "link").agg(
        count_if(isnull("vcount")).alias("events"),
        count("vcount").alias("stat_rows"),
        coalesce(F.sum("vcount"), lit(0)).alias("observations"),
        F.max(nan_to_null("vspeed")).alias("max_vspeed"),
    )
