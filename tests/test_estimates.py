"""Tests that sketches and samples stay within their error bounds."""

import bisect
import math

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, sqrt, when

from roadtick.functions.clock import timestamp_literal
from roadtick.operators import sketches
from roadtick.operators.history import sample_vehicles
from roadtick.plans import roads, upkeep
from tests.building import START
from tests.comparing import assert_matches_sql, collect_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_vehicles_is_accurate_at_every_cube_level(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT link, time::DATE AS day, count(DISTINCT name) FROM raw_positions
        WHERE name IS NOT NULL AND time IS NOT NULL AND link IS NOT NULL
        GROUP BY CUBE (link, day)""",
    )
    rows = collect_rows(roads.approx_distinct_vehicles(spark, data_dir))
    estimated = {row[:2]: row[2] for row in rows}
    assert estimated == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_sketches_have_bounded_size_and_deduplicate_vehicles_across_links(spark):
    events_df = spark.range(600_000).select(
        (col("id") % 200_000).alias("name"),
        timestamp_literal(START).alias("time"),
        floor(col("id") / 150_000).cast("string").alias("link"),
    )
    sketches_df = sketches.build_vehicle_sketches(events_df)
    num_registers, header_bytes = 2**14, 40
    assert all(
        len(sketch) <= num_registers + header_bytes
        for _, _, sketch in collect_rows(sketches_df)
    )
    for link, _, vehicle_count in collect_rows(
        sketches.estimate_distinct_vehicles(sketches_df)
    ):
        assert vehicle_count == pytest.approx(150_000 if link else 200_000, rel=0.05)


def test_approx_speed_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT date_trunc('hour', time) AS hour, link, list(speed ORDER BY speed)
        FROM raw_positions
        WHERE time IS NOT NULL AND link IS NOT NULL AND isfinite(speed) AND speed >= 0
        GROUP BY hour, ROLLUP (link)""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(roads.approx_speed_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for hour, link, speeds in exact:
        count, *quantiles = estimated[hour, link]
        assert count == len(speeds) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.15, 0.5, 0.85), quantiles):
            ranks = range(
                bisect.bisect_left(speeds, value) + 1, bisect.bisect(speeds, value) + 1
            )
            assert any(
                abs(rank - fraction * count) <= 0.01 * count + 1 for rank in ranks
            )


def assert_heavy_flows(estimates: list[tuple], exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    assert {row[:2] for row in estimates} >= {
        pair for pair, count in exact_counts.items() if count >= total / 500
    }
    for origin, destination, estimated_count, total_events in estimates:
        assert total_events == total
        assert exact_counts[origin, destination] >= total / 1000
        assert abs(estimated_count - exact_counts[origin, destination]) <= total / 1000


def test_approx_heavy_flows_are_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT (origin, destination), count(*) FROM raw_positions
        WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL""",
    )
    assert_heavy_flows(
        collect_rows(roads.approx_heavy_flows(spark, data_dir)), dict(exact_counts)
    )


def test_heavy_flows_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    origin = when(row_id % 4 == 0, floor(sqrt(row_id) / 3)).otherwise(-row_id)
    events_df = spark.range(400_000).select(
        origin.cast("string").alias("origin"), lit('"').alias("destination")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(events_df.groupBy(*events_df.columns).count())
    }
    assert_heavy_flows(
        collect_rows(sketches.estimate_heavy_flows(events_df)), exact_counts
    )


def test_probe_sample_keeps_full_vehicle_histories(spark, sample_dir):
    sample_df = upkeep.probe_vehicle_sample(spark, sample_dir)
    names = sorted({name for (name,) in collect_rows(sample_df.select("name"))})
    sql = f"SELECT * EXCLUDE (stored_at) FROM raw_positions WHERE name IN {names}"
    assert_matches_sql(sample_df, sample_dir, sql)


def test_samples_are_nested_and_unbiased_by_id_patterns(spark):
    vehicles_df = spark.range(10_000).select(
        nullif(col("id") * 1000, lit(0)).alias("name")
    )
    empty_sample, tenth_sample, half_sample, full_sample = (
        set(collect_rows(sample_vehicles(vehicles_df, fraction)))
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert empty_sample < tenth_sample < half_sample < full_sample
    assert (len(empty_sample), len(full_sample)) == (0, 9999)
    assert abs(len(tenth_sample) - 1000) <= 1.2 * math.sqrt(10_000)
