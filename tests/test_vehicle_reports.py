"""Test vehicle reports on small inputs against hand-computed or brute-force results."""

import random
from itertools import pairwise

from roadtick.functions.clock import HOUR
from roadtick.operators import conflicts, moves, network, trips
from roadtick.operators.fixes import select_fixes
from tests.building import NAN, at, event, create_df, history, road
from tests.comparing import assert_same_rows


def create_fixes_df(spark, events: list[dict]):
    return select_fixes(history(spark, events))


def test_trip_spans_hour_boundary_and_ends_at_gap_over_one_minute(spark):
    events = [
        event(1, HOUR - 65, "AB", 10.0, 8.0, origin=None),
        event(1, HOUR - 5, "AB", 50.0, 4.0, origin="first"),
        event(1, HOUR - 5, "later copy", 0.0, 0.0),
        event(1, HOUR, "AB", 70.0, 0.0, origin="second"),
        event(1, HOUR + 5, "BC", 5.0, 4.0),
        event(1, HOUR + 30, "BC", 9.0, NAN),
        event(1, HOUR + 66, "BC", 99.0, 0.0),
    ]
    assert_same_rows(
        trips.build_vehicle_trips(create_fixes_df(spark, events)),
        [
            (1, at(HOUR - 65), at(HOUR + 5), "first", "B", 4, 2, 60.0, 4.0, 1),
            (1, at(HOUR + 66), at(HOUR + 66), "A", "B", 1, 1, 0.0, 0.0, 0),
        ],
    )


def test_trip_within_hour_bucket_is_pre_aggregated_to_one_complete_row(spark):
    events = [
        event(1, hour * HOUR + second, link)
        for hour in range(3)
        for second, link in ((0, "AB"), (5, "BC"))
    ]
    partial_trips = trips._build_partial_trips(create_fixes_df(spark, events))
    assert_same_rows(
        partial_trips.select("whole", "visits"),
        [(at(hour * HOUR), 2) for hour in range(3)],
    )


def test_one_minute_trip_gap_limit_is_inclusive_at_hour_boundary(spark):
    next_hour_fixes = [
        (HOUR, "AB", 30.0),
        (HOUR + 5, "BC", 1.0),
        (HOUR + 10, "BC", 3.0),
    ]
    events = [event(1, HOUR - 60, "AB", 10.0), event(2, HOUR - 60.000001, "AB", 10.0)]
    events += [event(name, *fix) for name in (1, 2) for fix in next_hour_fixes]
    assert_same_rows(
        trips.build_vehicle_trips(create_fixes_df(spark, events)),
        [
            (1, at(HOUR - 60), at(HOUR + 10), "A", "B", 4, 2, 22.0, 10.0, 0),
            (
                2,
                at(HOUR - 60.000001),
                at(HOUR - 60.000001),
                "A",
                "B",
                1,
                1,
                0.0,
                10.0,
                0,
            ),
            (2, at(HOUR), at(HOUR + 10), "A", "B", 3, 2, 2.0, 10.0, 0),
        ],
    )


def test_trips_drop_null_keys_and_duplicates_but_keep_null_and_empty_strings(spark):
    events = [
        event(1, 5 * n, "", 7.0 * n, origin=None, destination="") for n in range(2)
    ]
    records = history(
        spark, [*events, event(None), event(second=None), event(1, 10, None)]
    )
    assert_same_rows(
        trips.build_vehicle_trips(select_fixes(records.union(records))),
        [(1, at(0), at(5), None, "", 2, 1, 7.0, 10.0, 0)],
    )


def test_implausible_moves_are_classified_by_fault_type(spark):
    locations = [
        ("AB", 0.0),
        ("AB", 250.0),
        ("AB", 500.5),
        ("AB", 9.0),
        ("CD", 0.0),
        ("other", 0.0),
    ]
    events = [event(1, 5 * tick, *location) for tick, location in enumerate(locations)]
    links = create_df(spark, "road_links", [road("A", "B"), road("C", "D")])
    assert_same_rows(
        moves.find_implausible_moves(create_fixes_df(spark, events), links).select(
            "time", "fault"
        ),
        [(at(10), "too_fast"), (at(15), "backwards"), (at(20), "disconnected")],
    )


def test_detours_include_only_connected_trips_and_loops_have_zero_shortest_distance(
    spark,
):
    links = [
        road("A", "B"),
        road("B", "C"),
        road("A", "C", length_m=700.0),
        road("B", "A"),
    ]
    routes = {1: ["AB", "BC"], 2: ["AB", "BA"], 3: ["AC", "AB"], 4: ["AB", "unmapped"]}
    events = [
        event(name, 5 * n, link)
        for name in routes
        for n, link in enumerate(routes[name])
    ]
    assert_same_rows(
        network.compute_trip_detours(
            create_fixes_df(spark, events), create_df(spark, "road_links", links)
        ),
        [(1, at(0), "A", "C", 1000.0, 700.0), (2, at(0), "A", "A", 1000.0, 0.0)],
    )


def test_finds_leaders_in_dense_traffic_and_across_empty_segments(spark):
    rng = random.Random(1)
    base_positions = [0, 24, 999, 1000, 3000, 9000]
    vehicles = sorted(
        (rng.choice(base_positions) + rng.randrange(3), name) for name in range(200)
    )
    events = [event(name, position=float(position)) for position, name in vehicles]
    leaders = conflicts.with_leader(create_fixes_df(spark, events)).select(
        "name", "leader.name"
    )
    expected = list(pairwise([*(name for _, name in vehicles), None]))
    assert_same_rows(leaders.toDF("name", "leader"), expected)
