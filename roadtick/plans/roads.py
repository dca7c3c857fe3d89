"""Reports per link, junction and map cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtick.functions.clock import Period
from roadtick.operators import diagrams, link_traffic, signals, sketches, studies
from roadtick.operators.fixes import select_fixes
from roadtick.plans.defaults import AFTER_CHANGE, BEFORE_CHANGE
from roadtick.sources.tables import read_table, read_tables
from roadtick.workspace import materialise

_HISTORY_AND_MAP = ("raw_positions", "road_links", "road_nodes")


def link_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the statistics to five-minute, hourly and daily grains, per link and network-wide."""
    return link_traffic.roll_up(read_table(spark, data_dir, "stored_link_stats"))


def busiest_links_per_hour(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the busiest links per hour, with each link's share of that hour's traffic."""
    return link_traffic.rank_busiest_links(
        read_table(spark, data_dir, "stored_link_stats"), places
    )


def link_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily speed percentiles per link and the share of readings above free flow."""
    history_df, links_df = read_tables(spark, data_dir, "raw_positions", "road_links")
    return link_traffic.compute_speed_percentiles(history_df, links_df)


def link_flow_and_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density, flow, speed and lost time per link and five-minute window."""
    stats_df, links_df = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return link_traffic.compute_flow_and_density(stats_df, links_df)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a link stayed below half its free-flow speed."""
    stats_df, links_df = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return link_traffic.find_congestion_episodes(stats_df, links_df)


def signal_queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue lengths at signals, per approach and five-minute window."""
    history_df, links_df = read_tables(spark, data_dir, "raw_positions", "road_links")
    return signals.compute_queue_lengths(select_fixes(history_df), links_df)


def junction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly stopped delay per signal phase, with the phase's share of green time."""
    history_df, links_df, nodes_df = read_tables(spark, data_dir, *_HISTORY_AND_MAP)
    return signals.compute_junction_delay(select_fixes(history_df), links_df, nodes_df)


def retime_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose green times for each signal in proportion to the traffic load on each phase."""
    history_df, links_df, nodes_df = read_tables(spark, data_dir, *_HISTORY_AND_MAP)
    return signals.propose_green_splits(select_fixes(history_df), links_df, nodes_df)


def before_after_speed_study(
    spark: SparkSession,
    data_dir: str,
    before: Sequence[str] = BEFORE_CHANGE,
    after: Sequence[str] = AFTER_CHANGE,
) -> DataFrame:
    """Test each link for a statistically significant speed change between two periods."""
    history_df = read_table(spark, data_dir, "raw_positions")
    return studies.compare_period_speeds(
        history_df, Period.parse(*before), Period.parse(*after)
    )


def time_space_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed per link, 50-metre segment and minute."""
    return diagrams.time_space_speeds(
        select_fixes(read_table(spark, data_dir, "raw_positions"))
    )


def traffic_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per minute and 250-metre map cell, for use as animation frames."""
    history_df, links_df, nodes_df = read_tables(spark, data_dir, *_HISTORY_AND_MAP)
    return diagrams.map_frames(select_fixes(history_df), links_df, nodes_df)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise a sketch per link and date; estimate distinct vehicles at each rollup level."""
    history_df = read_table(spark, data_dir, "raw_positions")
    return sketches.estimate_distinct_vehicles(
        materialise(sketches.build_vehicle_sketches(history_df), "sketches")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly speed percentiles, per link and network-wide."""
    return sketches.estimate_speed_quantiles(
        read_table(spark, data_dir, "raw_positions")
    )


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which origin-destination pairs put the most load on the network."""
    return sketches.estimate_heavy_flows(read_table(spark, data_dir, "raw_positions"))
