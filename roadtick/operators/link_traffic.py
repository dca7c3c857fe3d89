"""Traffic volume and speed metrics per link."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from roadtick.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    Period,
    timestamp_literal,
    seconds_between,
    window_start,
)
from roadtick.functions.readings import CONGESTED_RATIO, all_not_null, is_valid_reading
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.roads import join_roads, select_valid_stats
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.percentiles import percentile_columns, build_cumulative_histogram
from roadtick.toolkit.sequences import (
    highest,
    count_if,
    aggregate_sessions,
    total,
    with_lag_lead,
)

GRAINS = {"5min": FIVE_MINUTES, "hour": HOUR, "day": DAY}

# Standard traffic engineering percentiles for road speeds.
SPEED_PERCENTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def _weighted_speed() -> Column:
    return col("vcount") * col("vspeed")


def roll_up(stats: DataFrame) -> DataFrame:
    """Roll up statistics by five minutes, hour and day, per link and overall (null ``link``).

    The table is pre-aggregated to the finest grain before being exploded to the coarser ones.
    """
    five_minute_stats = (
        select_valid_stats(stats)
        .groupBy("link", window_start("time", FIVE_MINUTES).alias("time"))
        .agg(
            count("*").alias("stat_rows"),
            F.sum("vcount").alias("observations"),
            F.max("vcount").alias("peak_vcount"),
            F.sum(_weighted_speed()).alias("speed_sum"),
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            window_start("time", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        five_minute_stats.select("*", inline(array(*periods)))
        .withColumn("link", explode(array("link", lit(None))))
        .groupBy("grain", "period_start", "link")
        .agg(
            F.sum("stat_rows").alias("stat_rows"),
            F.sum("observations").alias("observations"),
            F.max("peak_vcount").alias("peak_vcount"),
            (F.sum("speed_sum") / F.sum("observations")).alias("mean_speed"),
        )
    )


def rank_busiest_links(stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top links by observation count, with their share; ties rank equally."""
    hourly_counts = (
        stats.filter(all_not_null("time", "link") & (col("vcount") > 0))
        .groupBy(window_start("time", HOUR).alias("hour_start"), "link")
        .agg(F.sum("vcount").alias("observations"))
    )
    # Any number of links may tie, so rank the distinct counts instead of the links. An hour with
    # n observations has fewer than sqrt(2n) distinct counts.
    hour_window = Window.partitionBy("hour_start")
    tie_count = count("*")
    cumulative_links = F.sum(tie_count).over(hour_window.orderBy(desc("observations")))
    hour_total = F.sum(tie_count * col("observations")).over(hour_window)
    rank_keys = ["hour_start", "observations"]
    ranks = hourly_counts.groupBy(*rank_keys).agg(
        (cumulative_links - tie_count + 1).alias("place"),
        (col("observations") / hour_total).alias("share"),
    )
    return join_lookup(hourly_counts, ranks.filter(col("place") <= top_n), rank_keys)


def find_empty_links(links: DataFrame, stats: DataFrame, period: Period) -> DataFrame:
    """Return links with no traffic in the period and the nearest traffic times before and after."""
    time = col("time")
    occupancy = (
        stats.filter(col("vcount") > 0)
        .groupBy("link")
        .agg(
            bool_or(period.contains()).alias("occupied"),
            F.max(when(time < timestamp_literal(period.start), time)).alias(
                "last_before"
            ),
            F.min(when(time > timestamp_literal(period.end), time)).alias(
                "first_after"
            ),
        )
    )
    return (
        links.join(occupancy, "link", "left")
        .filter(~col("occupied").eqNullSafe(True))
        .select("link", "last_before", "first_after")
    )


def select_speed_readings(events: DataFrame) -> DataFrame:
    """Return events with a time, a link and a valid speed; the vehicle name may be null."""
    return events.filter(all_not_null("time", "link") & is_valid_reading("speed"))


def compute_speed_percentiles(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and the share above free-flow speed per link and date."""
    group_cols = ["link", "event_date"]
    readings = select_speed_readings(events).withColumn("event_date", to_date("time"))
    histogram = join_lookup(
        build_cumulative_histogram(readings, group_cols, "speed"),
        links.select("link", "free_flow_speed"),
        "link",
        "left",
    )
    above_free_flow_count = (col("speed") > col("free_flow_speed")).cast("int") * col(
        "frequency"
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("frequency").alias("readings"),
        *percentile_columns("speed", SPEED_PERCENTILES),
        (F.sum(above_free_flow_count) / F.sum("frequency")).alias("above_free_flow"),
    )


def compute_flow_and_density(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Compute density, flow, speed and delay per road and five-minute window.

    Uses Edie's definitions, with each counted vehicle contributing one tick of travel time.
    ``density`` is in vehicles per lane-kilometre, and ``flow`` in vehicles per lane per hour.
    """
    slowdown = greatest(lit(0.0), 1 - col("vspeed") / col("free_flow_speed"))
    window_totals = (
        join_roads(
            select_valid_stats(stats), links, "length_m", "lanes", "free_flow_speed"
        )
        .groupBy("link", window_start("time", FIVE_MINUTES).alias("window_start"))
        .agg(
            (TICK_SECONDS * F.sum("vcount")).cast("double").alias("seconds"),
            (TICK_SECONDS * F.sum(_weighted_speed())).alias("metres"),
            (TICK_SECONDS * F.sum(col("vcount") * slowdown)).alias("lost_seconds"),
            F.max(FIVE_MINUTES * col("length_m") * col("lanes")).alias("area"),
        )
    )
    return window_totals.select(
        "link",
        "window_start",
        (1000 * col("seconds") / col("area")).alias("density"),
        (HOUR * col("metres") / col("area")).alias("flow"),
        (col("metres") / col("seconds")).alias("mean_speed"),
        "lost_seconds",
    )


def find_congestion_episodes(
    stats: DataFrame, links: DataFrame, max_gap: int = 10, min_seconds: int = 30
) -> DataFrame:
    """Find intervals of at least ``min_seconds`` during which a road stayed congested.

    An episode ends at an uncongested reading, or when more than ``max_gap`` seconds pass without
    a congested one.
    """
    is_congested = col("vspeed") < CONGESTED_RATIO * col("free_flow_speed")
    flagged_stats = join_roads(
        select_valid_stats(stats), links, "free_flow_speed"
    ).withColumn("slow", is_congested)
    episodes = aggregate_sessions(
        with_lag_lead(flagged_stats, "link", max_gap, previous=["slow"]).filter("slow"),
        "link",
        opens=~col("previous_slow").eqNullSafe(True),
        end_time=highest(col("time")),
        instants=count_if(),
        peak_vcount=highest(col("vcount")),
        vehicles=total(col("vcount")),
        speed_sum=total(_weighted_speed()),
    )
    return (
        episodes.filter(seconds_between("start_time", "end_time") >= min_seconds)
        .withColumn("mean_speed", col("speed_sum") / col("vehicles"))
        .drop("vehicles", "speed_sum")
    )
