"""Tests record conversion for the Kafka and MongoDB connectors; no running server is required."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id

from roadtick.schemas import EVENT, LINK_STATS, MESSAGE, MESSAGE_ID
from roadtick.sources.mongo import mongo_store
from roadtick.sources.topics import KafkaTopic
from tests.building import START, at, event, create_df
from tests.comparing import collect_rows


def test_ordered_records_are_sorted_within_partitions_and_have_no_key(spark):
    ticks = spark.range(200, 0, -1, 4).withColumn("value", col("id").cast("string"))
    records = KafkaTopic(spark, "broker.invalid", partitions=3).to_records(
        ticks, ["id"]
    )
    assert records.columns == ["value", "partition"]
    values_by_partition = defaultdict(list)
    for value, partition in collect_rows(records):
        values_by_partition[partition].append(int(value))
    assert sorted(values_by_partition) == [0, 1, 2]
    assert all(values == sorted(values) for values in values_by_partition.values())


def test_ordered_publishing_requires_partition_count(spark):
    with pytest.raises(ValueError):
        KafkaTopic(spark, "broker.invalid").to_records(spark.range(1), ["id"])


def test_converts_kafka_records_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages = KafkaTopic.from_records(
        create_df(spark, schema, [(None, b"{}", 2, 7, START)])
    )
    assert messages.schema.simpleString() == MESSAGE.simpleString()
    assert collect_rows(messages) == [(2, 7, START, b"{}")]


def test_each_stats_key_maps_to_one_document_id(spark):
    keys = [(at(0), "A"), (at(0), None), (at(0), "null"), (None, "A"), (at(5), "A")]
    stats_df = create_df(
        spark, LINK_STATS, [(*key, vcount, 1.0) for key in keys for vcount in (1, 2)]
    )
    documents = mongo_store(spark, "mongodb://db.invalid").stats.to_documents(stats_df)
    assert documents.select("_id").distinct().count() == len(keys)


def test_resent_event_gets_distinct_document_id(spark):
    duplicate_events = create_df(spark, EVENT, [event(), event()])
    events_with_ids = duplicate_events.withColumns(
        dict.fromkeys(MESSAGE_ID, monotonically_increasing_id())
    )
    documents = mongo_store(spark, "mongodb://db.invalid").history.to_documents(
        events_with_ids
    )
    assert documents.columns == ["_id", *EVENT.names]
    assert documents.select("_id").distinct().count() == 2
