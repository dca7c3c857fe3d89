"""Tests that sharding outputs each row exactly once, in a uniformly random, reproducible order."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from roadtick.llm.sharding import shuffle_into_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_shards_edge_case_rows_with_conflicting_columns(spark, shards):
    docs = with_conflicting_columns(
        documents(spark, make_document_rows(90) + make_edge_case_rows())
    )
    sharded_rows = collect_rows(
        shuffle_into_shards(docs.withColumn("shard", lit("old")), shards)
    )
    assert_same_rows([row[:-2] for row in sharded_rows], docs)
    assert_balanced_and_contiguous([row[-2:] for row in sharded_rows], shards)


def test_order_depends_on_seed_but_not_partitioning(spark, settings):
    rows = make_document_rows(200, words=3) * 2

    def get_order(seed: int, num_partitions: int) -> list[tuple]:
        settings("spark.sql.shuffle.partitions", num_partitions)
        docs = documents(
            spark, rows[::-1] if num_partitions == 2 else rows, num_partitions
        )
        return sorted(
            collect_rows(
                shuffle_into_shards(docs, 3, seed).select("shard", "slot", "doc_id")
            )
        )

    assert get_order(1, 2) == get_order(1, 5) != get_order(2, 5)


def test_order_is_uniformly_random(spark):
    sharded_df = shuffle_into_shards(spark.range(10_000), 1, bucket_bytes=100_000)
    assignments = collect_rows(sharded_df.select("id", "slot"))
    decile_counts = Counter(
        (row_id // 1000, slot // 1000) for row_id, slot in assignments
    )
    chi_square = sum((count - 100) ** 2 / 100 for count in decile_counts.values())
    assert len(decile_counts) == 100 and 45 < chi_square < 125

    shuffled_ids = [row_id for row_id, _ in sorted(assignments, key=lambda row: row[1])]
    ascents = sum(a < b for a, b in zip(shuffled_ids, shuffled_ids[1:]))
    assert ascents == pytest.approx(5000, abs=120)


def test_spreads_heavily_duplicated_row_across_buckets(spark):
    skewed_df = spark.range(9000).select(
        when(col("id") < 3000, col("id")).alias("doc_id")
    )
    sharded_df = shuffle_into_shards(skewed_df, 8).select(
        "doc_id", "shard", "slot", spark_partition_id()
    )
    rows = collect_rows(sharded_df)
    assert_balanced_and_contiguous([row[1:3] for row in rows], 8)
    duplicate_counts = Counter(
        partition_id for doc_id, _, _, partition_id in rows if doc_id is None
    )
    assert (
        sum(duplicate_counts.values()) == 6000 and max(duplicate_counts.values()) < 900
    )


def test_distinguishes_rows_by_nested_columns_and_null_position(spark):
    df = spark.sql(
        "VALUES (null, 'x', map(1, 2)), ('x', null, map(1, 2)), ('x', null, map())"
    )
    assert_same_rows(shuffle_into_shards(df, 2).drop("shard", "slot"), df)


def test_shard_files_are_sorted_by_slot(spark, folder):
    written = write_shards(
        documents(spark, make_document_rows(100)), folder, 3, bucket_bytes=5000
    )
    assert written.count() == 100
    files = sorted(Path(folder, "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(34))


def test_distinct_records_need_one_shuffle_and_no_python_udfs(spark):
    plan = (
        shuffle_into_shards(spark.range(50), 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("+- Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark, folder):
    written = write_shards(documents(spark, []), folder, 4)
    assert written.isEmpty() and {"shard", "slot"} < set(written.columns)
