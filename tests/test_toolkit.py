"""The building blocks agree with brute force, however finely their work is split."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    element_at,
    floor,
    isnull,
    spark_partition_id,
    unix_micros,
    when,
)

from roadtick.toolkit import joins, percentiles, ranges, ranking, sequences
from tests.building import at, create_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def timelines(rng) -> dict[int, list[float]]:
    """Seconds per key: one key never pauses, the others do."""
    gaps = {0: [60], 1: [0.5, 30, 60, 60.000001], 2: [59, 60, 60, 60, 60, 5000]}
    return {
        key: list(itertools.accumulate(rng.choices(gaps[key], k=300))) for key in gaps
    }


def create_timeline_df(spark, timelines):
    rows = [
        (key, at(second)) for key, seconds in timelines.items() for second in seconds
    ]
    return create_df(spark, "key int, time timestamp", rows)


def reference_sessions(seconds: list[float]) -> list[list]:
    spells = []
    for time in map(at, seconds):
        if not spells or (time - spells[-1][-1]).total_seconds() > 60:
            spells.append([])
        spells[-1].append(time)
    return spells


def test_neighbours_are_found_across_hours(spark, timelines):
    rows = sequences.with_lag_lead(
        create_timeline_df(spark, timelines), "key", 60, ["time"], ["time"]
    )
    expected = [
        (key, *triple)
        for key, seconds in timelines.items()
        for spell in reference_sessions(seconds)
        for triple in zip([None, *spell], spell, [*spell[1:], None])
    ]
    assert_same_rows(rows.select("key", "previous_time", "time", "next_time"), expected)


def test_spells_are_joined_across_many_hours(spark, timelines):
    spells = sequences.aggregate_sessions(
        sequences.with_lag_lead(
            create_timeline_df(spark, timelines), "key", 60, ["time"]
        ),
        "key",
        opens=isnull("previous_time"),
        size=sequences.count_if(),
        times=sequences.collect_in_time_order(unix_micros("time")),
    )
    expected = [
        (key, spell[0], len(spell), spell[-1])
        for key, seconds in timelines.items()
        for spell in reference_sessions(seconds)
    ]
    last = element_at("times", -1)["time"]
    assert_same_rows(spells.select("key", "start_time", "size", last), expected)


def test_places_run_through_all_partitions(spark, rng):
    rows = [(rng.choice([0, 0, 0, 1, 2]), number) for number in range(500)]
    placed = ranking.with_global_row_number(
        create_df(spark, "a int, b int", rows), desc("a"), "b"
    )
    in_order = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(placed, [(*row, place) for place, row in enumerate(in_order, 1)])


@pytest.mark.parametrize("aggregate", [max, sum])
def test_running_aggregates_carry_over_blocks(spark, rng, aggregate):
    rows = [
        (rng.choice([None, 1]), n, rng.choice([None, None, n % 17])) for n in range(200)
    ]
    table = create_df(spark, "key int, n int, value int", rows)
    block = floor(col("n") / 6)
    scanned = ranking.with_running_aggregate(
        table, aggregate.__name__, "value", ["key"], "n", block
    )

    def before(key, n):
        earlier = [value for k, _, value in rows[:n] if k == key and value is not None]
        return aggregate(earlier) if earlier else None

    expected = [
        (key, n, value, before(key, n), before(key, len(rows)))
        for key, n, value in rows
    ]
    assert_same_rows(scanned, expected)


def test_percentiles_equal_numpys(spark, rng):
    groups = {
        "single": [3.0],
        "tied": [0.0] * 30 + [2.0] * 70,
        "wide": [0.0] + [10 ** rng.uniform(-30, 30) for _ in range(333)],
    }
    rows = create_df(
        spark, "g string, v double", [(g, v) for g in groups for v in groups[g]]
    )
    fractions = {"lowest": 0.0, "p30": 0.3, "p85": 0.85, "highest": 1.0}
    histogram = percentiles.build_cumulative_histogram(rows, ["g"], "v")
    assert_same_rows(
        histogram.groupBy("g").agg(*percentiles.percentile_columns("v", fractions)),
        [
            (g, *map(float, np.quantile(groups[g], list(fractions.values()))))
            for g in groups
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_ROW_LIMIT])
def test_each_period_gets_each_of_its_rows_once(
    spark, rng, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    bounds = [rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 10.5)) for _ in range(60)]
    times = [at(bound + shift) for bound in bounds for shift in (-1, -0.5, 0, 0.5, 1)]
    periods = [(n, at(rng.choice(bounds)), at(rng.choice(bounds))) for n in range(200)]
    table = create_df(spark, "n int, start_time timestamp, end_time timestamp", periods)
    counts = ranges.PeriodTileIndex(table).aggregate(
        create_df(spark, "time timestamp", [(time,) for time in [*times, None]]),
        by=[],
        aggregates=[count("*").alias("rows")],
        merges=[F.sum("rows")],
    )
    expected = [
        (n, sum(start <= time <= end for time in times)) for n, start, end in periods
    ]
    assert_same_rows(counts, [row for row in expected if row[1]])


def test_best_rows_include_all_ties_and_no_nulls(spark):
    rows = create_df(
        spark, "g int, m int", [(None, 1), (None, 1), (None, 2), (1, None), (2, 5)]
    )
    assert_same_rows(
        ranking.filter_top_ranked(rows, "m", F.min, ["g"]),
        [(None, 1), (None, 1), (2, 5)],
    )
    assert_same_rows(ranking.filter_top_ranked(rows, "m", F.max), [(2, 5)])


def test_a_hot_key_is_split_even_against_an_aggregate_by_that_key(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    rows = spark.range(0, 100_000, 1, 8).select(
        key.alias("key"), F.hash("id").alias("value")
    )
    joined = joins.join_lookup(rows, rows.groupBy("key").count(), "key")
    assert len(collect_rows(joined)) == 100_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_a_salted_join_spreads_a_hot_key_and_loses_no_row(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = spark.range(9000).withColumn("key", when(col("id") < 3000, col("id") % 100))
    lookup = create_df(
        spark, "key long, value string", [(None, "hot"), (1, "quiet"), (-1, "unused")]
    )
    joined = joins.join_salted(rows, lookup, "key", salt_by="id", how="left")
    assert_same_rows(joined, joins.join_lookup(rows, lookup, "key", "left"))
    assert (
        max(
            size
            for _, size in collect_rows(joined.groupBy(spark_partition_id()).count())
        )
        < 3000
    )
