"""Publish events to a topic and ingest them into tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StringType

from roadtick.operators.link_stats import link_stats
from roadtick.operators.messages import (
    decode_events,
    parse_raw_events,
    to_messages,
    validate_messages,
)
from roadtick.schemas import (
    EVENT_FIELDS,
    MESSAGE,
    MESSAGE_ID,
    build_schema,
    get_field_types,
)
from roadtick.sources.mongo import MongoCollection
from roadtick.sources.stores import AppendTable, TrafficStore
from roadtick.sources.topics import KafkaTopic, LineTopic, has_offsets
from roadtick.streaming.runner import Flow, StreamJob, cached, with_console_output
from roadtick.streaming.statistics import apply_watermark


def publish_events(
    events: DataFrame, topic: KafkaTopic | LineTopic, in_order: bool = True
) -> None:
    """Publish one message per event; ``in_order`` sorts by time within each topic partition."""
    topic.publish(to_messages(events), order_by=["time"] if in_order else [])


def consume(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that decodes messages, prints them and appends them to a table."""
    events = parse_raw_events(messages, MESSAGE_ID)
    table = AppendTable(messages.sparkSession, f"{folder}/received", events.schema)
    flow = Flow(
        "received",
        events,
        with_console_output(table.append, "Received events"),
        [table],
    )
    return StreamJob([flow], f"{folder}/checkpoint", table.read)


def ingest(
    messages: DataFrame,
    store: TrafficStore,
    checkpoint: str,
    watermark_delay: str | None = None,
    display: bool = False,
    bulk: bool = False,
) -> StreamJob:
    """Build a job that appends every event to the history and upserts the link statistics.

    By default late events always update the statistics, so state is unbounded: one row per time and
    link. A ``watermark_delay`` such as ``"1 day"`` bounds the state; events behind the watermark or
    without a timestamp are then written only to the history. The tables are written independently
    and are eventually consistent.

    Use ``bulk`` to backfill in a few large batches. Each message is then read and decoded once
    instead of once per table, and the job is stateless: after a batch is appended, statistics for
    the affected dates are recomputed from the history. This is expensive for many small batches and
    excludes expired events. A checkpoint cannot be reused across the two modes.
    """
    is_mongo = isinstance(store.history, MongoCollection)
    if is_mongo and not has_offsets(messages):
        raise ValueError(
            "A MongoDB store tells events apart by offsets, which this topic lacks."
        )
    if bulk and (is_mongo or watermark_delay):
        raise ValueError(
            "A bulk ingest needs a Parquet store and takes no limit on lateness."
        )
    events = decode_events(messages, MESSAGE_ID)
    upsert = (
        with_console_output(store.stats.upsert, "Link statistics")
        if display
        else store.stats.upsert
    )

    def write_history_and_stats(batch: DataFrame, label: str) -> bool:
        written = store.history.append(batch, label)
        upsert(link_stats(store.history.read_touched_dates(label)), label)
        return written

    if bulk:
        flows = [
            Flow("bulk", events, write_history_and_stats, [store.history, store.stats])
        ]
    else:
        stats = link_stats(
            apply_watermark(events, watermark_delay) if watermark_delay else events
        )
        flows = [
            Flow("history", events, store.history.append, [store.history]),
            Flow("link_stats", stats, upsert, [store.stats]),
        ]
    return StreamJob(flows, checkpoint, store.stats.read)


class QuarantineSink:
    """Routes valid events to the ``accepted`` table and invalid raw messages to ``rejected``."""

    def __init__(self, messages: DataFrame, folder: str):
        spark = messages.sparkSession
        validated = validate_messages(messages)
        accepted_schema = validated.select(*MESSAGE_ID, *EVENT_FIELDS).schema
        rejected_schema = build_schema(**get_field_types(MESSAGE), reason=StringType())
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", accepted_schema, "time"
        )
        self.rejected = AppendTable(
            spark, f"{folder}/rejected", rejected_schema, "broker_time"
        )
        flow = Flow(
            "validation", validated, self._sort_out, [self.accepted, self.rejected]
        )
        self.job = StreamJob([flow], f"{folder}/checkpoint", self.rejected.read)

    def _sort_out(self, batch: DataFrame, label: str) -> bool:
        # Only rejected payloads are written, so null out the others before caching.
        payload = when(isnotnull("reason"), col("value"))
        with cached(batch.withColumn("value", payload)) as validated:
            accepted_written = self.accepted.append(
                validated.filter(isnull("reason")), label
            )
            rejected_written = self.rejected.append(
                validated.filter(isnotnull("reason")), label
            )
        return accepted_written or rejected_written
