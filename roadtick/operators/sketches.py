"""Approximate aggregations using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    to_json,
)

from roadtick.functions.clock import HOUR, window_start
from roadtick.functions.readings import all_not_null
from roadtick.operators.link_traffic import SPEED_PERCENTILES, select_speed_readings

# 2^14 HyperLogLog registers of one byte each give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# The frequent-items sketch has a maximum error of 3.5 * row count / counters. With this many
# counters per reportable pair, the error is under a fifth of the reporting threshold.
_COUNTERS_PER_REPORTED_PAIR = 20

# With a million input splits, no task merges more than this many sketches.
_FIRST_LEVEL_MERGE_GROUPS = 1000


def build_vehicle_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct vehicles per link and date."""
    return (
        events.filter(all_not_null("name", "time", "link"))
        .groupBy("link", to_date("time").alias("event_date"))
        .agg(hll_sketch_agg("name", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``vehicles`` per link and date; a null key marks a total over that key."""
    vehicle_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("link", "event_date").agg(vehicle_count.alias("vehicles"))


def estimate_speed_quantiles(events: DataFrame) -> DataFrame:
    """Estimate speed percentiles per hour and link; a null link marks the network-wide rollup."""
    quantiles = percentile_approx(
        "speed", list(SPEED_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        select_speed_readings(events)
        .withColumn("hour_start", window_start("time", HOUR))
        .groupingSets([["hour_start", "link"], ["hour_start"]], "hour_start", "link")
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_PERCENTILES)
            ),
        )
    )


def estimate_heavy_flows(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return origin-destination pairs whose estimated share of events is at least ``min_share``.

    Each task builds one frequent-items sketch, so memory use and shuffle size are independent of
    pair cardinality. A two-level merge avoids sending every input split's sketch to a single task.
    """
    max_pairs = math.ceil(1 / min_share)
    num_counters = lit(_COUNTERS_PER_REPORTED_PAIR * max_pairs)
    pair_key = to_json(struct("origin", "destination"))
    sketch = call_function("approx_top_k_accumulate", pair_key, num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_pairs = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * max_pairs)
    )
    return (
        events.filter(all_not_null("origin", "destination"))
        .withColumn("merger", spark_partition_id() % _FIRST_LEVEL_MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        # Without a grouping key, empty partitions would emit a sketch that Spark cannot serialise.
        .groupBy(lit(0).alias("everything"))
        .agg(top_pairs.alias("heaviest"), F.sum("events").alias("total_events"))
        .select(inline("heaviest").alias("pair", "events"), "total_events")
        .filter(col("events") >= min_share * col("total_events"))
        .withColumn("pair", from_json("pair", "origin string, destination string"))
        .select("pair.*", "events", "total_events")
    )
