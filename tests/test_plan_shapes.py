"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from roadtick.operators.events import replay_events
from roadtick.operators.fixes import is_valid_fix
from roadtick.operators.messages import decode_events
from roadtick.plans import periods, replay, roads, vehicles
from roadtick.plans.catalogue import all_jobs
from roadtick.schemas import TABLES
from roadtick.sources.tables import read_table, read_tables
from roadtick.sources.trajectory_csv import parse_csv_lines
from tests.building import write_table


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).rpartition("== Initial Plan ==")[0]


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings("spark.sql.maxMetadataStringLength", 2000)
    settings("spark.sql.debug.maxToStringFields", 200)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", all_jobs())
def test_jobs_handle_empty_tables_and_avoid_quadratic_joins_and_python_udfs(
    spark, empty_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    result_df = all_jobs()[name](spark, empty_dir)
    for plan in [*plans, get_physical_plan(result_df)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (periods.fewest_vehicle_links, "time:timestamp,link:string,vcount:bigint"),
        (periods.fastest_links, "time:timestamp,link:string,vspeed:double"),
        (periods.longest_routes, "time:timestamp,link:string,position:float"),
    ],
)
def test_period_queries_push_down_filters_prune_columns_and_reuse_exchange(
    spark, sample_dir, job, columns
):
    plan = get_final_adaptive_plan(job(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThanOrEqual\(time", plan
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}
    assert "ReusedExchange" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        periods.period_extremes,
        periods.windowed_period_answers,
        roads.link_speed_percentiles,
        vehicles.link_travel_times,
        vehicles.popular_routes,
        vehicles.turning_movements,
    ],
)
def test_branching_jobs_scan_raw_positions_once(spark, sample_dir, job):
    assert (
        get_final_adaptive_plan(job(spark, sample_dir)).count("raw_positions.parquet")
        == 1
    )


def test_trips_avoid_sorting_full_vehicle_history_in_one_partition(spark, sample_dir):
    plan = get_physical_plan(vehicles.origin_destination_matrix(spark, sample_dir))
    assert get_shuffle_keys(plan)[-3:] == [
        "name, _whole",
        "name, _hour_number",
        "name, time",
    ]
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_trips_and_visits_share_three_shuffles(spark, sample_dir):
    plan = get_physical_plan(vehicles.vehicle_trips(spark, sample_dir))
    assert get_shuffle_keys(plan) == ["name, whole", "name, _hour_number", "name, time"]
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"


def test_conflicts_shuffle_all_fixes_only_twice(spark, sample_dir):
    plan = get_physical_plan(vehicles.closing_conflicts(spark, sample_dir))
    fixes_plan = plan.partition("FileScan")[0]
    assert get_shuffle_keys(fixes_plan) == ["time, link, stretch", "name, time"]


def test_heavy_flow_sketches_are_merged_in_two_levels(spark, settings, sample_dir):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan = get_final_adaptive_plan(roads.approx_heavy_flows(spark, sample_dir))
    assert get_shuffle_keys(plan) == ["0", "merger"]


def test_filters_do_not_duplicate_parse_expressions(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "position_messages")
    assert (
        get_physical_plan(decode_events(messages_df).filter(is_valid_fix())).count(
            "from_json"
        )
        == 1
    )

    lines_df, runs_df = read_tables(
        spark, sample_dir, "trajectory_csv_lines", "replay_runs"
    )
    assert (
        get_physical_plan(replay_events(parse_csv_lines(lines_df), runs_df)).count(
            "split(line_text"
        )
        == 1
    )


def test_republished_messages_are_reparsed_only_as_fallback(spark, awkward_dir):
    plan = get_physical_plan(replay.republish_history(spark, awkward_dir))
    field_count_plan, _, decode_plan = plan.partition("Generate")
    assert re.search("CASE WHEN .* ELSE .*jsonObjectKeys", field_count_plan)
    assert decode_plan.count("from_json") == 1 and "jsonObjectKeys" not in decode_plan
