"""Graph analysis of the road network: shortest paths, congestion, PageRank and connectivity."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.operators import network
from roadtick.plans.defaults import CENTRE_NODE
from roadtick.plans.vehicles import stored_fixes
from roadtick.sources.tables import read_table, read_tables


def quickest_times_to_centre(
    spark: SparkSession, data_dir: str, target: str = CENTRE_NODE
) -> DataFrame:
    """Compute each node's shortest travel time and first link to ``target`` at observed speeds."""
    links, stats = read_tables(spark, data_dir, "road_links", "stored_link_stats")
    return network.compute_shortest_travel_times(links, stats, target)


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's route length with the shortest path between its endpoints."""
    links = read_table(spark, data_dir, "road_links")
    return network.compute_trip_detours(stored_fixes(spark, data_dir), links)


def reconstruct_lost_routes(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 120
) -> DataFrame:
    """Find gaps in vehicle routes caused by lost messages and infer the missing links."""
    links = read_table(spark, data_dir, "road_links")
    return network.reconstruct_route_gaps(
        stored_fixes(spark, data_dir), links, max_gap_seconds
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested links into clusters that are connected in space and time."""
    stats, links = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return network.find_congestion_clusters(stats, links)


def link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's PageRank from the observed traffic between links."""
    return network.compute_link_pagerank(stored_fixes(spark, data_dir))


def network_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed road graph."""
    return network.find_strongly_connected_components(
        read_table(spark, data_dir, "road_links")
    )
