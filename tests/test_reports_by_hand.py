"""Test reports on small boundary-case inputs against hand-computed results."""

from datetime import date

import pytest

from roadtick.functions.clock import DAY, HOUR
from roadtick.operators.events import WAITING
from roadtick.plans import ingest, learning, network, periods, replay, roads, upkeep
from roadtick.schemas import TABLES
from tests.building import INF, NAN, START, at, event, encode_payload, road, write_table
from tests.comparing import assert_same_rows

MIDNIGHT = -10 * HOUR

# Link stats with a null key, a zero vehicle count or an invalid speed.
INVALID_STATS = [(None, "AB", 9, 1.0), (at(1), None, 9, 1.0), (at(2), "AB", 0, 1.0)]
INVALID_STATS += [(at(3), "AB", 9, NAN), (at(4), "AB", 9, -1.0), (at(6), "AB", 9, None)]

# Events that are not valid position fixes, plus a later duplicate of vehicle 1's first fix.
INVALID_FIX_EVENTS = [
    event(None),
    event(9, None),
    event(9, speed=NAN),
    event(9, position=-1.0),
    event(1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes input tables as keyword arguments, with tuple or dict rows."""

    def run_job(job, *args, **tables):
        for name, rows in tables.items():
            rows = [
                r if isinstance(r, dict) else dict(zip(TABLES[name].names, r))
                for r in rows
            ]
            records = [
                {"record_id": n, "stored_at": START} | row for n, row in enumerate(rows)
            ]
            write_table(tmp_path, name, records)
        return job(spark, str(tmp_path), *args)

    return run_job


def make_observation(name=1, t=0.0, link="AB", x=0.0, v=10.0, **overrides) -> dict:
    defaults = {"run_id": 1, "dn": 5, "orig": "A", "dest": "B"}
    return defaults | {"name": name, "t": t, "link": link, "x": x, "v": v} | overrides


def test_link_stats_rollup(run):
    stats = [
        (at(299), "AB", 1, 10.0),
        (at(300), "AB", 3, 30.0),
        (at(300), "ab", 4, 0.0),
        *INVALID_STATS,
    ]
    totals = [("AB", 2, 4, 3, 25.0), ("ab", 1, 4, 4, 0.0), (None, 3, 8, 4, 12.5)]
    assert_same_rows(
        run(roads.link_stats_rollup, stored_link_stats=stats),
        [
            ("5min", at(0), "AB", 1, 1, 1, 10.0),
            ("5min", at(0), None, 1, 1, 1, 10.0),
            ("5min", at(300), "AB", 1, 3, 3, 30.0),
            ("5min", at(300), "ab", 1, 4, 4, 0.0),
            ("5min", at(300), None, 2, 7, 4, 90 / 7),
            *(("hour", at(0), *row) for row in totals),
            *(("day", at(MIDNIGHT), *row) for row in totals),
        ],
    )


def test_busiest_links_keep_ties_and_compute_share_over_all_links(run):
    counts = {"A": 4, "B": 2, "trip finished": 2, "D": 1}
    stats = [(at(HOUR - 1), link, vcount, NAN) for link, vcount in counts.items()]
    stats += [(at(0), "A", 1, None), (at(HOUR), "D", 1, 1.0), *INVALID_STATS[:3]]
    assert_same_rows(
        run(roads.busiest_links_per_hour, 2, stored_link_stats=stats),
        [
            (at(0), "A", 5, 1, 0.5),
            (at(0), "B", 2, 2, 0.2),
            (at(0), "trip finished", 2, 2, 0.2),
            (at(HOUR), "D", 1, 1, 1.0),
        ],
    )


def test_flow_and_density(run):
    links = [
        road("A", "B", lanes=2),
        road("B", "C", lanes=0),
        road("C", "D", length_m=0.0),
    ]
    stats = [(at(0), "AB", 4, 5.0), (at(5), "AB", 2, 35.0), (at(300), "BC", 3, 20.0)]
    stats += [(at(0), "CD", 1, 1.0), *INVALID_STATS]
    assert_same_rows(
        run(roads.link_flow_and_density, stored_link_stats=stats, road_links=links),
        [("AB", at(0), 0.1, 5.4, 15.0, 15.0), ("BC", at(300), 0.1, 7.2, 20.0, 0.0)],
    )


def test_congestion_episodes_span_midnight_and_end_at_gap_or_half_speed(run):
    speeds = {MIDNIGHT + second: 4.0 for second in (-20, -10, 0, 10, 21)}
    speeds |= {second: 10.0 if second == 120 else 4.0 for second in range(100, 155, 5)}
    stats = [(at(second), "AB", 1, vspeed) for second, vspeed in speeds.items()]
    stats += [(at(MIDNIGHT + 5), "AB", 4, 9.0), (at(MIDNIGHT + 6), "AB", 0, 20.0)]
    assert_same_rows(
        run(
            roads.congestion_episodes,
            stored_link_stats=stats,
            road_links=[road("A", "B")],
        ),
        [("AB", at(MIDNIGHT - 20), at(MIDNIGHT + 10), 5, 4, 6.5)],
    )


def test_congestion_clusters_connect_consecutive_links_but_not_converging_links(run):
    links = [road("A", "B"), road("B", "C"), road("D", "C")]
    cells = [(0, "BC"), (60, "BC"), (119, "AB"), (120, "AB"), (60, "DC"), (180, "BC")]
    stats = [(at(second), link, 1, 9.0) for second, link in cells] + [
        (at(120), "BC", 1, 10.0)
    ]
    assert_same_rows(
        run(
            network.congestion_clusters,
            stored_link_stats=stats + INVALID_STATS,
            road_links=links,
        ),
        [
            *(
                (link, at(second // 60 * 60), at(0), "BC", 4, 2)
                for second, link in cells[:4]
            ),
            ("DC", at(60), at(60), "DC", 1, 1),
            ("BC", at(180), at(180), "BC", 1, 1),
        ],
    )


def test_signal_queue_lengths(run):
    links = [road("A", "B", signal_group=0), road("B", "C")]
    events = [
        event(1, 0, "AB", 480.0, 0.0),
        event(2, 0, "AB", 450.0, 0.99),
        event(3, 0, speed=1.0),
    ]
    events += [
        event(3, 5),
        event(4, 300, "AB", 510.0, 0.0),
        event(5, 0, "BC", speed=0.0),
    ]
    assert_same_rows(
        run(
            roads.signal_queue_lengths,
            raw_positions=events + INVALID_FIX_EVENTS,
            road_links=links,
        ),
        [("AB", at(0), 2, 2, 1.0, 50.0), ("AB", at(300), 1, 1, 1.0, 0.0)],
    )


def test_junction_delay(run):
    links = [
        road(start, "B", signal_group=group) for start, group in zip("ACD", (0, 1, 3))
    ]
    events = [event(1, second, speed=0.0) for second in (0, 5, 10)] + [
        event(2, speed=1.0)
    ]
    events += [event(3, HOUR, "CB", speed=0.5), event(4, 0, "DB"), *INVALID_FIX_EVENTS]
    nodes = [("B", 0.0, 0.0, [20, None, 60])]
    assert_same_rows(
        run(
            roads.junction_delay,
            raw_positions=events,
            road_links=links,
            road_nodes=nodes,
        ),
        [
            ("B", 0, at(0), 2, 15, 7.5, 0.25),
            ("B", 1, at(HOUR), 1, 5, 5.0, None),
            ("B", 3, at(0), 1, 0, 0.0, None),
        ],
    )


def test_retiming_splits_cycle_by_critical_lane_volume_per_phase(run):
    links = [road("A", "B", signal_group=0, lanes=2), road("D", "B", signal_group=0)]
    links += [road("E", "B", signal_group=1, lanes=0), road("B", "C"), road("X", "Y")]
    transitions = [("AB", 10, "BC")] * 6 + [("DB", 5, "BC")] * 2 + [("EB", 5, "BC")]
    transitions += [("EB", 11, "BC"), ("EB", 5, "XY")]
    events = [event(name, 0, link) for name, (link, _, _) in enumerate(transitions)]
    events += [
        event(name, second, link) for name, (_, second, link) in enumerate(transitions)
    ]
    plans = {"B": [20, 30, 3], "C": [10, 20], "D": [10, None], "E": [10, 0], "X": None}
    nodes = [(node, 0.0, 0.0, plan) for node, plan in plans.items()]
    assert_same_rows(
        run(
            roads.retime_signals,
            raw_positions=events,
            road_links=links,
            road_nodes=nodes,
        ),
        [("B", 0, 20, 3.0, 35.0), ("B", 1, 30, 1.0, 15.0), ("B", 2, 3, 0.0, 3.0)]
        + [("C", 0, 10, 0.0, 10.0), ("C", 1, 20, 0.0, 20.0)],
    )


def test_speed_study_counts_each_vehicle_once(run):
    speeds_after = {"AB": 5.0, "BC": 11.0, "CD": 12.0}
    events = [
        event(1, 0, "DE", speed=2.0),
        event(1, 5, "DE", speed=4.0),
        event(1, 6, "DE"),
    ]
    for i, (link, speed) in enumerate(speeds_after.items(), start=1):
        for name in range(10 * i, 10 * i + 10):
            events += [event(name, 0, link, speed=10.0 + (-1) ** name)]
            events += [event(name, DAY, link, speed=speed + (-1) ** name)]
    study_periods = ("1/6/2024 10:0:0", "1/6/2024 10:0:5"), (
        "2/6/2024 10:0:0",
        "2/6/2024 10:0:0",
    )
    std_error = (2 / 9) ** 0.5
    assert_same_rows(
        run(
            roads.before_after_speed_study,
            *study_periods,
            raw_positions=events + INVALID_FIX_EVENTS
        ),
        [
            ("AB", 10, 10, 10.0, 5.0, std_error, "slower"),
            ("BC", 10, 10, 10.0, 11.0, std_error, "unclear"),
            ("CD", 10, 10, 10.0, 12.0, std_error, "faster"),
            ("DE", 1, 0, 3.0, None, None, "too_few"),
        ],
    )


def test_time_space_cells(run):
    events = [
        event(1, 0, speed=0.0),
        event(1, 59, "AB", 49.5, 1.0),
        event(2, 0, speed=5.0),
    ]
    events += [event(3, 0, "AB", 50.0), event(3, 60, "AB", 99.0), *INVALID_FIX_EVENTS]
    assert_same_rows(
        run(roads.time_space_speeds, raw_positions=events),
        [
            ("AB", 0.0, at(0), 3, 2, 2.0, 1 / 3),
            ("AB", 50.0, at(0), 1, 1, 10.0, 0.0),
            ("AB", 50.0, at(60), 1, 1, 10.0, 0.0),
        ],
    )


def test_map_frames_floor_cell_indices_and_clamp_positions_to_link_length(run):
    nodes = [("A", -250.0, -1.0, None), ("B", 250.0, -1.0, None), ("C", NAN, 0.0, None)]
    positions = [0.0, 249.0, 250.0, 9000.0]
    events = [
        event(1, 5 * n, "AB", position, 2.0 * n) for n, position in enumerate(positions)
    ]
    events += [event(2, 0, "BC"), event(3, 0, "unmapped"), *INVALID_FIX_EVENTS]
    links = [road("A", "B"), road("B", "C")]
    assert_same_rows(
        run(
            roads.traffic_map_frames,
            raw_positions=events,
            road_links=links,
            road_nodes=nodes,
        ),
        [
            (at(0), -1, -1, 2, 1, 1.0),
            (at(0), 0, -1, 1, 1, 4.0),
            (at(0), 1, -1, 1, 1, 6.0),
        ],
    )


def test_speed_density_regression(run):
    link_params = {"AB": (10, -2.0), "BC": (10, 2.0), "CD": (9, -2.0), "DE": (10, 0.0)}
    stats = [
        (at(10 * vcount), link, vcount, 20.0 + slope * vcount)
        for link, (num_rows, slope) in link_params.items()
        for vcount in range(1, num_rows + 1)
    ]
    links = [road(*link, lanes=2 if link == "AB" else None) for link in link_params]
    assert_same_rows(
        run(
            learning.fit_speed_density,
            stored_link_stats=stats + INVALID_STATS,
            road_links=links,
        ),
        [("AB", 10, 20.0, -2.0, 10.0), ("BC", 10, 20.0, 1.0, None)],
    )


def test_empty_links(run):
    observations = [(0, "AB", 1), (10, "BC", 1), (5, "CD", 0), (5, "cd", 1)]
    observations += [(second, "CD", 1) for second in (-9, -1, 11, 30)]
    stats = [(at(second), link, vcount, None) for second, link, vcount in observations]
    tables = {"stored_link_stats": [*stats, (None, "DE", 1, 1.0)]}
    tables["road_links"] = [road(*link) for link in ("AB", "BC", "CD", "DE")]
    assert_same_rows(
        run(
            periods.empty_links_in_period,
            "1/6/2024 10:0:0",
            "1/6/2024 10:0:10",
            **tables
        ),
        [("CD", at(-1), at(11)), ("DE", None, None)],
    )


def test_positions_as_of(run):
    requests = [
        (1, None, "1/6/2024 10:1:0", "exit"),
        (2, "1/6/2024 10:0:0", "2024-06-01", "1"),
    ]
    events = [event(1, 0, position=7.0), event(2, -1), event(3, 30), event(3, 60, "BC")]
    events += [event(3, 61), event(1, 30, speed=None), *INVALID_FIX_EVENTS]
    assert_same_rows(
        run(
            periods.vehicle_positions_as_of,
            period_requests=requests,
            raw_positions=events,
        ),
        [
            (1, 1, at(60), at(0), "AB", 7.0, 10.0),
            (1, 3, at(60), at(60), "BC", 0.0, 10.0),
        ],
    )


def test_history_quality(run):
    events = [
        event(1, stored_at=at(DAY)),
        event(1, link="AB ", position=INF, speed=-1.0),
    ]
    events += [event(None, None, None, None, NAN)] * 2 + [event(2, None)]
    assert_same_rows(
        run(
            upkeep.history_quality_report,
            raw_positions=events,
            road_links=[road("A", "B")],
        ),
        [
            (date(2024, 6, 1), 4, 2, 3, 2, 1, 3, 3, 1),
            (date(2024, 6, 2), 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_reconciliation(run):
    speeds = {
        0: (10.0, 10.0000005),
        1: (NAN, NAN),
        2: (None, None),
        3: (10.0, NAN),
        4: (None, 1.0),
    }
    events = [event(1, second, speed=speed) for second, (speed, _) in speeds.items()]
    events += [event(None, None, None), event(1, 5), event(1, 5), event(1, 6)]
    stats = [
        (at(second), "AB", 1, stored_speed)
        for second, (_, stored_speed) in speeds.items()
    ]
    stats += [(None, None, 0, 10.0), (at(5), "AB", 1, 99.0), (at(6), "ab", 1, 10.0)]
    assert_same_rows(
        run(
            upkeep.reconcile_stats_with_history,
            raw_positions=events,
            stored_link_stats=stats,
        ),
        [
            (at(3), "AB", "speed", 1, NAN, 1, 10.0),
            (at(4), "AB", "speed", 1, 1.0, 1, None),
            (at(5), "AB", "count", 1, 99.0, 2, 10.0),
            (at(6), "AB", "missing", None, None, 1, 10.0),
            (at(6), "ab", "orphan", 1, 10.0, None, None),
        ],
    )


def test_delivery_delay(run):
    arrivals = [
        (0, 10.5, 10),
        (0, 9.0, 10),
        (0, 11.0, None),
        (0, HOUR, 9),
        (1, 0.0, None),
    ]
    messages = [
        (
            partition,
            offset,
            at(arrival_second),
            encode_payload(event(second=event_second)),
        )
        for offset, (partition, arrival_second, event_second) in enumerate(arrivals)
    ]
    assert_same_rows(
        run(ingest.topic_delivery_delay, position_messages=messages),
        [
            (0, at(0), 3, 1, -0.25, 0.5, 0),
            (0, at(HOUR), 1, 0, HOUR - 9.0, HOUR - 9.0, 1),
            (1, at(0), 1, 1, None, None, 0),
        ],
    )


def test_demand_counts_platoon_at_first_observation(run):
    rows = [
        make_observation(1, 29.5, WAITING),
        make_observation(1, 35.0),
        make_observation(2, 0.0, dn=None),
    ]
    rows += [
        make_observation(3, 30.0),
        make_observation(3, -5.0),
        make_observation(4, NAN),
        make_observation(None),
    ]
    assert_same_rows(
        run(replay.observed_demand, trajectories=rows * 2),
        [(1, "A", "B", 0.0, 2, 6, 0.2), (1, "A", "B", 30.0, 1, 5, 5 / 30)],
    )


def test_origin_waiting_times(run):
    waiting = [
        make_observation(name, t, WAITING, -1.0)
        for name in (1, 2, 3)
        for t in (5.0, 10.0)
    ]
    driving = [
        make_observation(1, 5.0),
        make_observation(1, 12.5),
        make_observation(2, 25.0),
        make_observation(3, 0.0),
    ]
    rows = [*waiting, *driving, make_observation(4), make_observation(1, orig="C")]
    assert_same_rows(
        run(replay.origin_waiting_times, trajectories=rows * 2),
        [(1, "A", 4, 3, 1, 13.75, 20.0), (1, "C", 1, 0, 0, None, None)],
    )


def test_resampling(run):
    rows = [
        make_observation(t=2.5, x=0.0, v=0.0),
        make_observation(t=12.5, x=100.0, v=20.0),
    ]
    rows += [make_observation(t=43.0), make_observation(t=50.0, link="BC", x=9.0)]
    rows += [
        make_observation(t=50.0, link="BC", x=8.0),
        make_observation(t=55.0, link="BC", v=NAN),
    ]
    rows += [make_observation(2, 3594.0, x=0.0), make_observation(2, 3624.0, x=300.0)]
    assert_same_rows(
        run(replay.resample_trajectories, trajectories=rows),
        [
            (1, 1, 5, "AB", 25.0, 5.0, False),
            (1, 1, 10, "AB", 75.0, 15.0, False),
            (1, 1, 50, "BC", 8.0, 10.0, True),
            (1, 2, 3595, "AB", 10.0, 10.0, False),
        ],
    )


def test_replay_drop_audit(run):
    rows = [
        make_observation(t=t, link=WAITING)
        for t in (None, NAN, -5.0, 3600.0, INF, 2.5, 3595.0)
    ]
    rows += [make_observation(link=None), make_observation(link=WAITING.upper())] * 2
    assert_same_rows(
        run(replay.replay_drop_audit, trajectories=rows, replay_runs=[(2, START)]),
        [(1, False, 11, 2, 3, 1, 1, 4), (2, True, 0, 0, 0, 0, 0, 0)],
    )
