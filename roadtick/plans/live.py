"""Live views of the position stream. Each job drains the topic and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.sources.tables import read_position_stream, read_table
from roadtick.streaming import answers, stalls, statistics, vehicles
from roadtick.streaming.redelivery import MESSAGES_PER_BATCH, replay_in_arrival_order
from roadtick.workspace import new_folder_path


def running_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and display vehicle count and mean speed per time and link on each micro-batch."""
    stream = read_position_stream(spark, data_dir)
    return statistics.running_stats(
        stream, new_folder_path(spark, "running-stats")
    ).drain()


def stream_bounded_state_link_stats(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "10 minutes",
    min_batches: int = 7,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Compute link statistics with bounded state from size-limited batches in arrival order."""
    backlog = read_table(spark, data_dir, "position_messages")
    stream = replay_in_arrival_order(backlog, min_batches, messages_per_batch)
    return statistics.bounded_stats(
        stream, new_folder_path(spark, "bounded-stats"), lateness
    ).drain()


def stream_deduplicated_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link statistics after deduplicating redelivered events."""
    stream = read_position_stream(spark, data_dir)
    return statistics.deduplicated_stats(
        stream, new_folder_path(spark, "deduplicated-stats")
    ).drain()


def stream_stats_with_late_cutoff(
    spark: SparkSession, data_dir: str, max_delay_seconds: float = 120
) -> DataFrame:
    """Compute link statistics for on-time events and count late ones routed to a side table."""
    stream = read_position_stream(spark, data_dir)
    folder = new_folder_path(spark, "timely-stats")
    return statistics.timely_stats(stream, folder, max_delay_seconds).drain()


def stream_sliding_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link statistics over five-minute windows that slide every minute."""
    stream = read_position_stream(spark, data_dir)
    return statistics.sliding_stats(
        stream, new_folder_path(spark, "sliding-stats")
    ).drain()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the minutes in which a road's mean speed is below half its free-flow speed."""
    stream = read_position_stream(spark, data_dir)
    links = read_table(spark, data_dir, "road_links")
    return statistics.detect_congestion(
        stream, links, new_folder_path(spark, "alerts")
    ).drain()


def stream_live_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked links for each of the three questions per hour."""
    stream = read_position_stream(spark, data_dir)
    return answers.live_answers(stream, new_folder_path(spark, "live-answers")).drain()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each vehicle."""
    stream = read_position_stream(spark, data_dir)
    return vehicles.latest_positions(
        stream, new_folder_path(spark, "latest-positions")
    ).drain()


def stream_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events into trips, including trips that are still open."""
    stream = read_position_stream(spark, data_dir)
    return vehicles.sessionize_trips(
        stream, new_folder_path(spark, "live-trips")
    ).drain()


def stream_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vehicle's link changes between consecutive ticks."""
    stream = read_position_stream(spark, data_dir)
    return vehicles.link_changes(stream, new_folder_path(spark, "link-changes")).drain()


def stream_stalled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicles that are stationary on one link for at least a minute."""
    stream = read_position_stream(spark, data_dir)
    return stalls.detect_stalled_vehicles(
        stream, new_folder_path(spark, "stalls")
    ).drain()
