"""Trajectory replay to a topic: CSV export and import, replay stages and the drop audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtick.functions.clock import format_time
from roadtick.functions.readings import all_not_null
from roadtick.functions.wire import decode_utf8, field_count
from roadtick.operators import events, messages, trajectories
from roadtick.operators.events import HORIZON_SECONDS, TICK_SECONDS, TickGrid
from roadtick.schemas import (
    EVENT,
    EVENT_FIELDS,
    OBSERVATION,
    PRECISE_RAW_EVENT,
    conform_to_schema,
)
from roadtick.sources.tables import read_table_parallel, read_table, read_tables
from roadtick.sources.topics import LineTopic
from roadtick.sources.trajectory_csv import export_csv, parse_csv_lines, read_csv
from roadtick.streaming.ingest import publish_events
from roadtick.workspace import new_folder_path, materialise_to_parquet


def export_trajectories_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the trajectories to CSV, overwriting any previous export, and read the files back."""
    folder = folder or new_folder_path(spark, "export")
    export_csv(read_table_parallel(spark, data_dir, "trajectories"), folder)
    return read_csv(spark, folder)


def exported_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trajectories to CSV and read back the eight observation columns by name."""
    folder = new_folder_path(spark, "export")
    export_csv(read_table_parallel(spark, data_dir, "trajectories"), folder)
    return read_csv(spark, folder, OBSERVATION)


def load_trajectory_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load CSVs with varying headers into one table in a new ``folder``; flag malformed rows."""
    lines_df = read_table_parallel(spark, data_dir, "trajectory_csv_lines")
    return materialise_to_parquet(
        parse_csv_lines(lines_df),
        folder or new_folder_path(spark, "typed-trajectories"),
    )


def on_tick_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectory rows that fall exactly on a five-second tick."""
    return events.filter_to_ticks(read_table(spark, data_dir, "trajectories"))


def entered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectory rows of vehicles that are no longer waiting at their origin."""
    return events.drop_waiting(read_table(spark, data_dir, "trajectories"))


def observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each on-tick observation in the replayed runs."""
    trajectories_df, runs_df = read_tables(
        spark, data_dir, "trajectories", "replay_runs"
    )
    timestamped_df = events.with_event_time(
        events.filter_to_ticks(trajectories_df), runs_df
    )
    return timestamped_df.select("run_id", "name", "t", "time")


def replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position events of all replayed runs, with full-precision readings."""
    return events.replay_events(
        *read_tables(spark, data_dir, "trajectories", "replay_runs")
    )


def conformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position events of all replayed runs, cast to the history schema."""
    return conform_to_schema(replayed_events(spark, data_dir), EVENT)


def wire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's timestamp in the message wire format."""
    history_df = read_table(spark, data_dir, "raw_positions")
    return history_df.select("record_id", format_time("time").alias("time"))


def encoded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each stored event as a JSON message payload."""
    payloads_df = messages.to_messages(read_table(spark, data_dir, "raw_positions"))
    return payloads_df.select(decode_utf8(col("value")).alias("json"))


def replay_csv_to_topic(
    spark: SparkSession,
    data_dir: str,
    step: int = TICK_SECONDS,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Replay the runs' CSV files to a topic in tick order and read the messages back."""
    lines_df = read_table_parallel(spark, data_dir, "trajectory_csv_lines")
    runs_df = read_table(spark, data_dir, "replay_runs")
    return _replay(
        events.replay_events(
            parse_csv_lines(lines_df), runs_df, TickGrid(step, horizon)
        )
    )


def replay_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trajectory table to a topic in tick order and read the messages back."""
    return _replay(replayed_events(spark, data_dir))


def _replay(events_df: DataFrame) -> DataFrame:
    spark = events_df.sparkSession
    topic = LineTopic(spark, new_folder_path(spark, "topic"))
    publish_events(events_df, topic)
    return messages.parse_raw_events(topic.read(), schema=PRECISE_RAW_EVENT)


def republish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a new topic and return the parsed messages with their field counts."""
    topic = LineTopic(spark, new_folder_path(spark, "topic"))
    publish_events(read_table(spark, data_dir, "raw_positions"), topic, in_order=False)
    parsed_df = messages.parse_raw_events(topic.read(), ["value"])
    num_fields = field_count(col("value"), is_complete=all_not_null(*EVENT_FIELDS))
    return parsed_df.select(*EVENT_FIELDS, num_fields.alias("field_count"))


def replay_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's trajectory rows as sendable or dropped, broken down by drop reason."""
    return events.audit_replay(
        *read_tables(spark, data_dir, "trajectories", "replay_runs")
    )


def observed_demand(
    spark: SparkSession, data_dir: str, interval: int = 30
) -> DataFrame:
    """Count requested departures per run, origin, destination and ``interval``-second window."""
    return trajectories.compute_demand(
        read_table(spark, data_dir, "trajectories"), interval
    )


def origin_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long vehicles wait to enter the network, per run and origin."""
    return trajectories.compute_origin_waiting_times(
        read_table(spark, data_dir, "trajectories")
    )


def resample_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the trajectories to five-second ticks, interpolating short gaps."""
    return trajectories.resample(read_table(spark, data_dir, "trajectories"))
