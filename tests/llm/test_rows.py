"""Tests that joins on document identity match a plain join and spread skewed keys across tasks."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from roadtick.llm.rows import identity, join_by_identity
from roadtick.toolkit import joins
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins for tables with more than one row."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 1)


def select_row_keys(docs):
    return docs.select(identity(docs).alias("key"))


@pytest.mark.parametrize(
    ("how", "rare"), [("inner", False), ("left", True), ("left_anti", True)]
)
def test_matches_plain_join(spark, no_broadcasts, how, rare):
    duplicates = [
        (50, "ka", None),
        (51, None, None),
        (None, "mo", None),
        (None, "mo ka", None),
    ] * 9
    keys_df = select_row_keys(documents(spark, make_edge_case_rows(10) + duplicates))
    lookup_df = keys_df.distinct().filter("key.doc_id IS NULL OR key.doc_id % 2 = 0")
    lookup_df = lookup_df.withColumn("found", col("key.text_hash"))
    joined = join_by_identity(keys_df, lookup_df, "key", how, rare, rows_per_id=5)
    expected = keys_df.join(lookup_df, "key", how)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))


def test_spreads_skewed_join_key_across_partitions(spark, settings, no_broadcasts):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = select_row_keys(
        spark.range(0, 800, 1, 8).selectExpr("id div 800 AS doc_id", "'ka' AS text")
    )
    joined = join_by_identity(
        keys_df, keys_df.distinct(), "key", "inner", rows_per_id=100
    )
    partition_sizes = dict(collect_rows(joined.groupBy(spark_partition_id()).count()))
    assert sum(partition_sizes.values()) == 800 and max(partition_sizes.values()) <= 400


def test_empty_input_returns_no_rows(spark):
    keys_df = select_row_keys(documents(spark, []))
    assert_same_rows(join_by_identity(keys_df, keys_df, "key", "left"), [])
