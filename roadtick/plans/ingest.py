"""Ingestion from the topic to the stores: decoding, consuming and validating messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from roadtick.functions.clock import Period, parse_time, parse_bound_datetime
from roadtick.functions.wire import decode_json, decode_utf8
from roadtick.operators import messages, quality, requests
from roadtick.operators.events import replay_events
from roadtick.operators.questions import answer_all_questions
from roadtick.plans.defaults import INGEST_STOPS, PERIOD_END, PERIOD_START
from roadtick.plans.replay import export_trajectories_csv
from roadtick.schemas import LINK_STATS_KEY, MESSAGE_ID
from roadtick.sources.stores import AppendTable, TrafficStore
from roadtick.sources.tables import read_position_stream, read_table
from roadtick.sources.topics import LineTopic
from roadtick.streaming.ingest import QuarantineSink, consume, ingest, publish_events
from roadtick.streaming.redelivery import StagedReplay, replay_in_arrival_order
from roadtick.streaming.runner import Flow, StreamJob
from roadtick.toolkit.joins import join_lookup
from roadtick.workspace import new_folder_path


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each message's partition, offset, broker time and size, from the earliest offset."""
    log_stream = read_position_stream(spark, data_dir)
    log_stream = log_stream.select(*MESSAGE_ID, "broker_time", _payload_bytes())
    folder = new_folder_path(spark, "message-log")
    log_table = AppendTable(spark, f"{folder}/log", log_stream.schema)
    flow = Flow("log", log_stream, log_table.append, [log_table])
    return StreamJob([flow], f"{folder}/checkpoint", log_table.read).drain()


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload as UTF-8 text."""
    messages_df = read_table(spark, data_dir, "position_messages")
    return messages_df.select(*MESSAGE_ID, decode_utf8(col("value")).alias("text"))


def decoded_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's JSON payload into a typed ``event`` struct."""
    messages_df = read_table(spark, data_dir, "position_messages")
    return messages_df.select(*MESSAGE_ID, decode_json(col("value")).alias("event"))


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's event into eight columns, leaving the event time unparsed."""
    return messages.parse_raw_events(
        read_table(spark, data_dir, "position_messages"), MESSAGE_ID
    )


def message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw event time and its parsed timestamp (null if invalid)."""
    return flat_events(spark, data_dir).select(
        *MESSAGE_ID, col("time").alias("sent_time"), parse_time("time").alias("time")
    )


def consume_position_topic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode and display the topic; reusing ``folder`` resumes from its checkpoint."""
    stream = read_position_stream(spark, data_dir)
    return consume(stream, folder or new_folder_path(spark, "consumer")).drain()


def consume_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the first half of the topic, stop, and resume once the second half has arrived."""
    replay = StagedReplay(read_table(spark, data_dir, "position_messages"))
    job = consume(replay.stream(), new_folder_path(spark, "consumer"))
    replay.feed(job, replay.even_stops(2))
    return job.read()


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid events, then return the quarantined messages with their rejection reasons."""
    stream = read_position_stream(spark, data_dir)
    quarantine = QuarantineSink(stream, new_folder_path(spark, "validated"))
    return quarantine.job.drain().select(*MESSAGE_ID, "reason", _payload_bytes())


def topic_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery delay and out-of-order message counts per partition and hour."""
    return quality.compute_delivery_delay(
        read_table(spark, data_dir, "position_messages")
    )


def ingest_positions_and_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new store and return its statistics with history row counts."""
    store, job = _create_ingest_job(read_position_stream(spark, data_dir))
    stats = job.drain()
    row_counts = (
        store.history.read().groupBy(*LINK_STATS_KEY).agg(count("*").alias("raw_rows"))
    )
    return join_lookup(stats, row_counts, LINK_STATS_KEY, "left").fillna(
        {"raw_rows": 0}
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = INGEST_STOPS
) -> DataFrame:
    """Ingest the topic, restarting at each of ``stops`` and once more with no new data.

    Returns the event history joined to the stored statistics on time and link.
    """
    replay = StagedReplay(read_table(spark, data_dir, "position_messages"))
    store, job = _create_ingest_job(replay.stream())
    replay.feed(job, [parse_bound_datetime(stop) for stop in stops])
    stats = job.drain()
    return join_lookup(store.history.read(), stats, LINK_STATS_KEY, "left")


def trajectories_to_answers(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Run end to end: export, replay and ingest the trajectories, then answer all questions."""
    period = Period.parse(start, end)
    trajectories = export_trajectories_csv(spark, data_dir)
    topic = LineTopic(spark, new_folder_path(spark, "topic"))
    publish_events(
        replay_events(trajectories, read_table(spark, data_dir, "replay_runs")), topic
    )
    store, job = _create_ingest_job(topic.stream(), bulk=True)
    job.run()
    return answer_all_questions(store.stats.read(period), store.history.read(period))


def answer_requests_from_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the topic into a store and answer all user-entered period requests from it.

    Reusing ``folder`` ingests only the messages that have arrived since the previous call.
    """
    store, job = _create_ingest_job(read_position_stream(spark, data_dir), folder)
    job.run()
    requests_df = read_table(spark, data_dir, "period_requests")
    return requests.answer_requests(
        requests_df, store.stats.read(), store.history.read()
    )


def ingest_with_store_upkeep(
    spark: SparkSession, data_dir: str, batches: int = 20, folder: str | None = None
) -> DataFrame:
    """Ingest the topic in many micro-batches while the stores compact and vacuum their files.

    Returns a summary of both stores per hour and link. ``folder`` must be new or come from an
    earlier call, in which case that run is resumed.
    """
    folder = folder or new_folder_path(spark, "store")
    backlog = read_table(spark, data_dir, "position_messages")
    stream = replay_in_arrival_order(
        backlog, batches, messages_per_batch=None, folder=f"{folder}/topic"
    )
    store, job = _create_ingest_job(stream, folder)
    job.run()
    return quality.summarise_store_contents(store.history.read(), store.stats.read())


def _create_ingest_job(
    stream: DataFrame, folder: str | None = None, bulk: bool = False
) -> tuple[TrafficStore, StreamJob]:
    folder = folder or new_folder_path(stream.sparkSession, "store")
    store = TrafficStore.at(stream.sparkSession, folder)
    return store, ingest(stream, store, f"{folder}/checkpoint", bulk=bulk)


def _payload_bytes() -> Column:
    return length("value").cast("long").alias("payload_bytes")
