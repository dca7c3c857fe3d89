"""Vehicle-level reports built from the stored history."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.functions.clock import Period
from roadtick.operators import conflicts, moves, trips
from roadtick.operators.fixes import select_fixes
from roadtick.plans.defaults import PERIOD_END, PERIOD_START
from roadtick.sources.tables import read_table


def stored_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's valid events, deduplicated by vehicle and timestamp."""
    return select_fixes(read_table(spark, data_dir, "raw_positions"))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's history into trips and return one summary row per trip."""
    return trips.build_vehicle_trips(stored_fixes(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip counts and durations per origin-destination pair."""
    return trips.build_origin_destination_matrix(stored_fixes(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Rank the most frequent link sequences per origin-destination pair."""
    return trips.popular_routes(stored_fixes(spark, data_dir), places)


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 95th-percentile travel times per link and hour."""
    return trips.compute_link_travel_times(stored_fixes(spark, data_dir))


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly turn counts and shares from each link to its downstream links."""
    links_df = read_table(spark, data_dir, "road_links")
    return moves.count_turning_movements(stored_fixes(spark, data_dir), links_df)


def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle moves that go backwards, are too fast or jump between unconnected links."""
    links_df = read_table(spark, data_dir, "road_links")
    return moves.find_implausible_moves(stored_fixes(spark, data_dir), links_df)


def farthest_driven_vehicles(
    spark: SparkSession,
    data_dir: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    places: int = 100,
) -> DataFrame:
    """Return the top vehicles by total distance driven across links in a period."""
    fixes_df = stored_fixes(spark, data_dir).filter(Period.parse(start, end).contains())
    return moves.rank_vehicles_by_distance(
        fixes_df, read_table(spark, data_dir, "road_links"), places
    )


def closing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose time to collision with the vehicle ahead is under three seconds."""
    return conflicts.closing_conflicts(stored_fixes(spark, data_dir))
