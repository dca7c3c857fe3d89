"""Tests for timestamp functions, period bound parsing and message serialization."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, encode

from roadtick.functions import clock, wire
from roadtick.functions.readings import all_not_null
from roadtick.operators import events, messages
from roadtick.plans import ingest, periods, replay
from roadtick.plans.ingest_sql import FLAT_EVENTS
from roadtick.schemas import EVENT, EVENT_FIELDS, MESSAGE_ID, conform_to_schema
from tests.building import (
    INF,
    NAN,
    START,
    at,
    event,
    create_df,
    encode_payload,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

VALID_BOUNDS = {
    "04/06/2024 08:15:30": datetime(2024, 6, 4, 8, 15, 30),
    "1/6/2024 9:0:5": datetime(2024, 6, 1, 9, 0, 5),
    "29/2/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "10/3/2024 2:30:0": datetime(2024, 3, 10, 2, 30),
    "1/1/0001 0:0:0": datetime(1, 1, 1),
}

# Synthetic examples of invalid user input.
MALFORMED_BOUNDS = [
    None,
    "",
    "exit",
    "04/06/2024",
    "04/06/24 08:15:00",
    "2024-06-04 08:15:00",
    "29/2/2023 0:0:0",
    "06/13/2024 08:15:00",
    "04/06/2024 24:00:00",
    "04/06/2024 08:15:60",
    "1/1/0000 0:0:0",
    "004/06/2024 08:15:00",
    " 04/06/2024 08:15:00",
    "04/06/2024 08:15:00\n",
    "04/06/2024 08:15:00.5",
    "٤/06/2024 08:15:00",
]


def test_spark_and_python_parse_bounds_consistently(spark):
    bounds_df = create_df(
        spark, "text string", [(text,) for text in [*VALID_BOUNDS, *MALFORMED_BOUNDS]]
    )
    parsed = dict(collect_rows(bounds_df.select("text", clock.parse_bound("text"))))
    assert parsed == VALID_BOUNDS | dict.fromkeys(MALFORMED_BOUNDS)
    for text, expected in VALID_BOUNDS.items():
        assert clock.parse_bound_datetime(text) == expected.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("text", MALFORMED_BOUNDS)
def test_jobs_reject_malformed_bounds(spark, awkward_dir, text):
    for job in (periods.fewest_vehicle_links, periods.longest_routes):
        with pytest.raises(ValueError):
            job(spark, awkward_dir, end=text)


@pytest.mark.parametrize(
    "job", [periods.min_vcount, periods.max_vspeed, periods.max_distance]
)
def test_reversed_period_returns_no_rows(spark, awkward_dir, job):
    assert job(spark, awkward_dir, "7/6/2024 0:0:0", "1/6/2024 0:0:0").isEmpty()


def test_window_start_floors_timestamps_including_pre_epoch(spark):
    timestamps = [at(299.999999), at(300), datetime(1969, 12, 31, 23, 59, 59, 500)]
    df = create_df(spark, "time timestamp", [(timestamp,) for timestamp in timestamps])
    starts_df = df.select(clock.window_start("time", clock.FIVE_MINUTES))
    assert collect_rows(starts_df) == [
        (at(0),),
        (at(300),),
        (datetime(1969, 12, 31, 23, 55),),
    ]


NULL_EVENT = dict.fromkeys(EVENT_FIELDS)

# Synthetic valid and malformed messages, as (payload, expected fields, rejection reason).
PAYLOADS = [
    (encode_payload(event()), event(), None),
    (encode_payload(event(speed=NAN, link=None)), event(speed=NAN, link=None), None),
    (encode_payload(event(position=3)), event(position=3.0), None),
    (encode_payload(event(name="7")), event(name=None), "wrong_type"),
    (encode_payload(event(name=7.0)), event(name=None), "wrong_type"),
    (encode_payload(event(name=2**63)), event(name=None), "wrong_type"),
    (
        encode_payload(event(speed="fast", time="soon")),
        event(speed=None, second=None),
        "wrong_type",
    ),
    (encode_payload(event(time="31/02/2024 10:00:00")), event(second=None), "bad_time"),
    (encode_payload(event(second=None)), event(second=None), "bad_time"),
    (b'{"name": "7", "link": "AB"}', NULL_EVENT | {"link": "AB"}, "missing_field"),
    (b"{}", NULL_EVENT, "missing_field"),
    (encode_payload(event())[:-1], NULL_EVENT, "not_json"),
    (b"[" + encode_payload(event()) + b"]", NULL_EVENT, "not_json"),
    (b"\xff\xfe", NULL_EVENT, "not_json"),
    (b"", NULL_EVENT, "not_json"),
    (None, NULL_EVENT, "not_json"),
]


def test_validation_keeps_parseable_fields_and_reports_first_error(spark):
    messages_df = create_df(
        spark, "value binary", [(value,) for value, _, _ in PAYLOADS]
    )
    assert_same_rows(
        messages.validate_messages(messages_df),
        [(value, *fields.values(), reason) for value, fields, reason in PAYLOADS],
    )


def test_field_count_matches_with_and_without_decoded_event(spark):
    # Synthetic edge-case and malformed payloads.
    truncated = encode_payload(event())[:-1]
    expected_counts = {
        encode_payload(event()): 8,
        encode_payload(event(speed=NAN)): 8,
        encode_payload(event(link=None)): 8,
        encode_payload(event(link='A,"B":')): 8,
        encode_payload(event(link={"a": 1})): 8,
        truncated + b', "lane": 2}': 9,
        truncated + b', "name": 2}': 9,
        encode_payload(event(link="A,B")).replace(b'"name": 1, ', b""): 7,
        b"{}": 0,
        truncated: None,
        b"[" + encode_payload(event()) + b"]": None,
        b"": None,
        None: None,
    }
    messages_df = create_df(
        spark, "value binary", [(value,) for value in expected_counts]
    )
    parsed_df = messages.parse_raw_events(messages_df, ["value"])
    for is_complete in (False, all_not_null(*EVENT_FIELDS)):
        counts_df = parsed_df.select(
            "value", wire.field_count(col("value"), is_complete)
        )
        assert dict(collect_rows(counts_df)) == expected_counts


def test_republish_keeps_all_fields_of_null_duplicate_and_edge_case_events(
    spark, tmp_path
):
    records = [
        event(),
        event(),
        NULL_EVENT,
        event(origin="", link='A,"B":'),
        event(speed=NAN),
    ]
    write_table(
        tmp_path, "raw_positions", [{"record_id": 1} | fields for fields in records]
    )
    assert_same_rows(
        replay.republish_history(spark, str(tmp_path)),
        [(*json.loads(encode_payload(fields)).values(), 8) for fields in records],
    )


def test_encoding_writes_nulls_and_unquoted_nan_and_infinity(spark):
    edge_case_event = event(link='"speed":"NaN"', position=INF, spacing=None, speed=NAN)
    [(_, value)] = collect_rows(
        messages.to_messages(create_df(spark, EVENT, [edge_case_event]))
    )
    assert value.endswith(b'"position":Infinity,"spacing":null,"speed":NaN}')
    assert json.loads(value)["link"] == '"speed":"NaN"'


_TEXT = st.none() | st.text()
_READING = st.none() | st.floats(width=32)
_EVENTS = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    _TEXT,
    _TEXT,
    st.none() | st.datetimes().map(lambda timestamp: timestamp.replace(microsecond=0)),
    _TEXT,
    _READING,
    _READING,
    _READING,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(_EVENTS, min_size=20, max_size=40))
def test_event_serialization_round_trips(spark, rows):
    assert_same_rows(
        messages.decode_events(messages.to_messages(create_df(spark, EVENT, rows))),
        rows,
    )


def test_conform_to_schema_casts_selects_and_null_fills_columns(spark):
    input_df = create_df(
        spark, "speed string, extra int, name int", [("2.5", 0, 1), ("fast", 0, 2)]
    )
    conformed_df = conform_to_schema(input_df, EVENT)
    assert conformed_df.schema.simpleString() == EVENT.simpleString()
    assert collect_rows(conformed_df.select("name", "link", "speed")) == [
        (1, None, 2.5),
        (2, None, None),
    ]


def test_drop_waiting_accepts_custom_statuses(spark):
    df = create_df(
        spark, "link string", [(events.WAITING,), ("trip finished",), (None,)]
    )
    assert collect_rows(events.drop_waiting(df, ["trip finished"])) == [
        (events.WAITING,),
        (None,),
    ]


def test_with_clock_truncates_start_time_to_seconds(spark):
    ticks_df = create_df(spark, "t double", [(0.0,), (3595.0,)])
    timestamped_df = events.with_clock(ticks_df, clock.timestamp_literal(at(0.999)))
    assert collect_rows(timestamped_df.select("time")) == [(START,), (at(3595),)]


def test_payload_texts_match_utf8_decoded_payloads(spark, awkward_dir):
    raw_messages = run_sql(
        awkward_dir, f"SELECT {', '.join(MESSAGE_ID)}, value FROM position_messages"
    )
    expected = [
        (*key, None if value is None else value.decode(errors="replace"))
        for *key, value in raw_messages
    ]
    assert_same_rows(ingest.payload_texts(spark, awkward_dir), expected)


def test_decoded_structs_contain_event_fields(spark, awkward_dir):
    flattened_df = ingest.decoded_structs(spark, awkward_dir).select(
        *MESSAGE_ID, "event.*"
    )
    assert_matches_sql(flattened_df, awkward_dir, FLAT_EVENTS)


def test_encoded_history_round_trips(spark, awkward_dir):
    payloads_df = replay.encoded_history(spark, awkward_dir).select(
        encode("json", "UTF-8")
    )
    assert_matches_sql(
        messages.decode_events(payloads_df.toDF("value")),
        awkward_dir,
        """SELECT * EXCLUDE (record_id, stored_at) REPLACE (date_trunc('second', time) AS time)
        FROM raw_positions""",
    )
