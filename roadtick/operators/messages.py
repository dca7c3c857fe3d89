"""Serialise and deserialise position events as topic messages, for batches and streams."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, map_contains_key, when
from pyspark.sql.types import StructType

from roadtick.functions.clock import format_time, parse_time
from roadtick.functions.readings import all_not_null
from roadtick.functions.structs import expand_struct
from roadtick.functions.wire import decode_json, encode_json, parse_json_map
from roadtick.schemas import EVENT_FIELDS, READING_FIELDS, RAW_EVENT


def to_messages(events: DataFrame) -> DataFrame:
    """Serialise each event to a JSON ``value``, keeping ``time`` for message ordering."""
    return events.select("time", encode_json(format_time("time")).alias("value"))


def parse_raw_events(
    messages: DataFrame, keep_cols: Sequence[str] = (), schema: StructType = RAW_EVENT
) -> DataFrame:
    """Parse each message into event fields alongside ``keep_cols``, leaving time as a string."""
    return messages.select(*keep_cols, expand_struct(decode_json(col("value"), schema)))


def decode_events(messages: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a typed event plus ``keep_cols``. Malformed payloads never raise."""
    return parse_raw_events(messages, keep_cols).withColumn("time", parse_time("time"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the typed event fields and ``reason``: the first validation error, or null if valid.

    Errors are checked in this order: ``not_json``, ``missing_field``, ``wrong_type``, ``bad_time``.
    An explicit null counts as present, and unknown fields are allowed.
    """
    # Events without nulls are valid, so only the few remaining messages are parsed a second time.
    is_complete = all_not_null(*EVENT_FIELDS)
    raw_fields = col("_texts")
    missing_field_checks = [
        ~map_contains_key(raw_fields, name) for name in EVENT_FIELDS
    ]
    wrong_type_checks = [
        raw_fields[name].isNotNull() & isnull(name)
        for name in ("name", *READING_FIELDS)
    ]
    reason = (
        when(is_complete, None)
        .when(raw_fields.isNull(), "not_json")
        .when(reduce(or_, missing_field_checks), "missing_field")
        .when(reduce(or_, wrong_type_checks), "wrong_type")
        .when(isnull("time"), "bad_time")
    )
    return (
        decode_events(messages, messages.columns)
        .withColumn("_texts", when(~is_complete, parse_json_map(col("value"))))
        .withColumn("reason", reason)
        .drop("_texts")
    )
