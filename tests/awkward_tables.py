"""Generate small random test tables with a high density of edge cases.

Values are drawn from short lists, so ties and exact threshold values are common. Events cluster
around hour boundaries, midnight and the jobs' default cutoffs, and one vehicle has a continuous
trip lasting several hours.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import INF, NAN, encode_payload, road, write_table

_BASE_TIMESTAMPS = [
    datetime(2024, 6, 4, 8, 15, 30),
    datetime(2024, 6, 4, 13),
    datetime(2024, 6, 5),
    datetime(2024, 6, 5, 8, 16),
    datetime(2024, 6, 5, 17, 16),
    datetime(2024, 6, 6),
    datetime(2024, 6, 6, 8, 16),
]
_NODES = ["CORE", "A", "B", "C", "a", "É", "￮", "😀"]
_UNKNOWN_LINKS = [
    "trip finished",
    "",
    " AB",
    'A, "B"\\',
    "ÉA",
    "NaN",
    "#null",
    "x" * 700,
]
_INVALID_READINGS = [None, NAN, INF, -INF, -1.0]
_EDGE_CASE_CELLS = ["err", "1,5", " 5", "5", "5.0", "1d"]
_WAITING = "waiting at origin node"


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all ten test tables to ``output_dir``."""
    rng = random.Random(seed)
    links = _generate_links(rng)
    tables = {
        "road_links": links,
        "road_nodes": _generate_nodes(rng),
        "raw_positions": _generate_history(rng, _generate_events(rng, links)),
        "position_messages": _generate_messages(rng, _generate_events(rng, links)),
        "stored_link_stats": _generate_stats(rng, links, 0.8),
        "link_stat_updates": _generate_updates(rng, links),
        "trajectories": _generate_trajectories(rng, ["two\nlines", "crlf\r\n", "cr\r"]),
        "trajectory_csv_lines": _generate_csv_lines(
            rng, _generate_trajectories(rng, [])
        ),
        "replay_runs": [
            {
                "run_id": run_id,
                "started_at": rng.choice(_BASE_TIMESTAMPS[:4])
                - timedelta(seconds=19.25),
            }
            for run_id in (1, 2, 3, 4, 99)
        ],
        "period_requests": _generate_requests(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows)


def _maybe_replace(
    rng: random.Random, value, replacements: list, probability: float = 0.04
):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_links(rng: random.Random) -> list[dict]:
    pairs = {(a, b) for a in _NODES for b in rng.sample(_NODES, 2)} | {
        ("A", "A"),
        ("A", "CORE"),
    }
    links = [
        road(
            *pair,
            length_m=rng.choice([100.0, 250.0, 333.5]),
            free_flow_speed=rng.choice([10.0, 20.0]),
            lanes=rng.choice([None, -1, 0, 1, 3]),
            signal_group=rng.choice([None, -1, 0, 0, 1, 1, 5]),
        )
        for pair in sorted(pairs)
    ]
    parallel_links = [
        link | {"link": link["link"] + "2", "length_m": 50.0} for link in links[:2]
    ]
    invalid_links = [
        road("B", f"dead end {i}", signal_group=0) | {column: value}
        for i, (column, value) in enumerate(
            (c, v)
            for c in ("length_m", "free_flow_speed")
            for v in (0.0, -5.0, NAN, INF)
        )
    ]
    return (
        links
        + parallel_links
        + invalid_links
        + [road("island", "isle"), road("isle", "island")]
    )


def _generate_nodes(rng: random.Random) -> list[dict]:
    signal_plans = [[20, 30], [None, 10], [0, 0], [], None, [10, -30], [25, 15, 5]]
    return [
        {
            "node": node,
            "x": rng.choice([-500.0, 0.0, 250.0, 777.7]),
            "y": y,
            "green_seconds": plan,
        }
        for node, plan, y in zip(
            _NODES, signal_plans, [0.0, -250.0, 10.0, 500.0, NAN, -0.0004, 90.0]
        )
    ]


def _generate_events(rng: random.Random, links: list[dict]) -> list[dict]:
    events = _generate_trip_events(
        rng, links, 2**40, _BASE_TIMESTAMPS[2] - timedelta(hours=2), 700, [5, 5, 10, 60]
    )
    for vehicle_id in range(-1, 14):
        for base_time in rng.sample(_BASE_TIMESTAMPS, 5):
            start = base_time - timedelta(seconds=5 * rng.randrange(24))
            events += _generate_trip_events(
                rng, links, vehicle_id, start, 28, [5] * 20 + [1, 10, 60, 61, 0.5]
            )
    duplicates = rng.sample(events, 150) + [events[0]] * 200
    revisions = [
        event | {"speed": 0.5, "link": "AA"} for event in rng.sample(events, 80)
    ]
    return events + duplicates + revisions + [dict.fromkeys(events[0])] * 3


def _generate_trip_events(
    rng,
    links: list[dict],
    vehicle_id: int,
    time: datetime,
    num_events: int,
    gap_seconds: list,
) -> list[dict]:
    link, position, speed, events = rng.choice(links), 0.0, 10.0, []
    origin = rng.choice(_NODES[:2])
    destination = rng.choice(_NODES[:3])
    for _ in range(num_events):
        events.append(
            {
                "name": _maybe_replace(rng, vehicle_id, [None], 0.01),
                "origin": _maybe_replace(rng, origin, [None, ""], 0.3),
                "destination": _maybe_replace(rng, destination, [None, "a"], 0.3),
                "time": _maybe_replace(rng, time, [None], 0.01),
                "link": _maybe_replace(
                    rng, link["link"], [None, *_UNKNOWN_LINKS], 0.02
                ),
                "position": _maybe_replace(
                    rng, position, [*_INVALID_READINGS, 0.1, 5000.0], 0.03
                ),
                "spacing": rng.choice([None, NAN, -1.0, 25.0]),
                "speed": _maybe_replace(rng, speed, _INVALID_READINGS, 0.02),
            }
        )
        time += timedelta(seconds=rng.choice(gap_seconds))
        speed = _maybe_replace(
            rng, speed, [0.0, 0.0, 0.75, 1.0, 5.0, 10.0, 20.0, 50.0], 0.15
        )
        position += 5 * speed
        if position > 250:
            next_links = [
                candidate
                for candidate in links
                if candidate["from_node"] == link["to_node"]
            ]
            link, position = (
                rng.choice(_maybe_replace(rng, next_links or links, [links], 0.1)),
                0.0,
            )
    return events


def _generate_arrival_time(rng: random.Random, event: dict) -> datetime:
    delay = _maybe_replace(
        rng, rng.choice([0, 1.5]), [-3, 120, 120.000001, 601, 70000], 0.2
    )
    return (event["time"] or _BASE_TIMESTAMPS[3]).replace(microsecond=0) + timedelta(
        seconds=delay
    )


def _generate_history(rng: random.Random, events: list[dict]) -> list[dict]:
    ids = rng.sample(range(-len(events), len(events)), len(events))
    return [
        {"record_id": i, "stored_at": _generate_arrival_time(rng, e)} | e
        for i, e in zip(ids, events)
    ]


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    arrivals = sorted(
        ((_generate_arrival_time(rng, e), encode_payload(e)) for e in events),
        key=lambda pair: pair[0],
    )
    return [
        {
            "topic_partition": rng.choice([0, 0, 1, 7]),
            "topic_offset": 100 * i,
            "broker_time": broker_time,
            "value": _mutate_payload(rng, payload) if rng.random() < 0.06 else payload,
        }
        for i, (broker_time, payload) in enumerate(arrivals)
    ]


def _mutate_payload(rng: random.Random, payload: bytes) -> bytes | None:
    """Return a deliberately malformed or unusually formatted variant of the payload."""
    fields = json.loads(payload)
    mutations = [
        *({"name": name} for name in ("7", 7.0, True, [7], "")),
        *({"speed": speed} for speed in ("12.5", "fast", {"speed": 3}, 3, False)),
        *(
            {"time": f"{date_text} 08:00:00"}
            for date_text in ("31/06/2024", "4/6/2024", "2024-06-04")
        ),
        *(
            {"time": f"04/06/2024 {time_text}"}
            for time_text in ("24:00:00", "08:00:00 ", "08:00:00\n")
        ),
        {"Name": 5, "extra": {"link": "nested", "codes": [1, None]}},
    ]
    del fields[rng.choice(list(fields))]
    variants = [json.loads(payload) | mutation for mutation in mutations] + [
        fields,
        {},
        [fields],
        None,
        5,
    ]
    unparseable = [
        None,
        b"",
        b" ",
        b"restarting",
        b"\xff\xc0{",
        payload[:-1],
        payload[:40],
    ]
    return rng.choice(
        [json.dumps(v, ensure_ascii=False).encode() for v in variants] + unparseable
    )


def _generate_stats(
    rng: random.Random, links: list[dict], density: float
) -> list[dict]:
    rows = []
    for link in [None, *_UNKNOWN_LINKS[:3], *(link["link"] for link in links[:-1])]:
        times, speed = [None], 15.0
        for base_time in rng.sample(_BASE_TIMESTAMPS, 3):
            offsets = [
                _maybe_replace(rng, 5 * tick, [5 * tick + 0.25])
                for tick in range(-24, 24)
            ]
            times += [base_time + timedelta(seconds=offset) for offset in offsets]
        for time in times:
            speed = _maybe_replace(
                rng, speed, [0.0, 2.5, 5.0, 10.0, 15.0, 15.0, 15.0, 15.25], 0.08
            )
            if rng.random() < density:
                vcount = _maybe_replace(rng, rng.choice([1, 1, 2, 4]), [0, -1], 0.005)
                vspeed = _maybe_replace(rng, speed, _INVALID_READINGS, 0.01)
                rows.append(
                    {"time": time, "link": link, "vcount": vcount, "vspeed": vspeed}
                )
    return rows


def _generate_updates(rng: random.Random, links: list[dict]) -> list[dict]:
    rows = [
        row | {"batch_id": batch_id}
        for batch_id in (-2, 0, 9)
        for row in _generate_stats(rng, links, 0.3)
    ]
    return rows + rng.sample(rows, 200)


def _generate_trajectories(rng: random.Random, extra_links: list[str]) -> list[dict]:
    edge_case_links = [
        None,
        _WAITING,
        _WAITING.title(),
        f"{_WAITING} ",
        *_UNKNOWN_LINKS,
        *extra_links,
    ]
    rows = []
    for run_id, vehicle_id in (
        (run_id, vehicle_id) for run_id in range(6) for vehicle_id in range(6)
    ):
        t = rng.choice([-10.0, 0.0, 3570.0])
        wait_steps = rng.choice([0, 0, 3, 30])
        for step in range(25):
            link = _WAITING if step < wait_steps else f"L{step // 8}"
            rows.append(
                {
                    "run_id": run_id,
                    "name": _maybe_replace(rng, vehicle_id, [None, 2**62 + 1]),
                    "dn": _maybe_replace(rng, 5, [None]),
                    "orig": _maybe_replace(
                        rng, _NODES[vehicle_id % 2], [None, "", " A "]
                    ),
                    "dest": _maybe_replace(rng, "B", [None, "", '"']),
                    "t": _maybe_replace(rng, t, [None, NAN, INF, -INF, 1e300]),
                    "link": _maybe_replace(rng, link, edge_case_links, 0.12),
                    "x": _maybe_replace(
                        rng,
                        -1.0 if step < wait_steps else rng.random() * 99,
                        _INVALID_READINGS,
                    ),
                    "s": rng.choice([None, -1.0, 1e-7, 0.1 + 0.2]),
                    "v": _maybe_replace(
                        rng, rng.choice([0.0, 7.25, 30.0]), _INVALID_READINGS[:2]
                    ),
                }
            )
            t += _maybe_replace(rng, 5, [0, 0.5, 2, 2.5, 3, 30, 35], 0.25)
    return rows + rng.sample(rows, 40)


def _generate_csv_lines(rng: random.Random, trajectories: list[dict]) -> list[dict]:
    lines = []
    for run_id in range(6):
        columns = rng.sample("remark name dn orig dest t link x s v".split(), 9)
        records = [columns]
        for row in trajectories:
            if row["run_id"] == run_id:
                cells = [row.get(column, 'a "b", c') for column in columns]
                # Deliberately corrupt some cells and lines.
                cells = [_maybe_replace(rng, c, _EDGE_CASE_CELLS, 0.02) for c in cells]
                records.append(
                    _maybe_replace(
                        rng, cells, [[], cells[:4], [*cells, ""], columns], 0.1
                    )
                )
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if run_id == 2 else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(records)
        lines += [
            {"run_id": run_id, "line_no": run_id + 2 * i, "line_text": line}
            for i, line in enumerate(buffer.getvalue().split("\n"))
        ]
    return lines + [
        {"run_id": 9, "line_no": n, "line_text": t} for n, t in enumerate(["", "1,2"])
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    malformed_times = [
        None,
        "",
        "exit",
        "31/6/2024 0:0:0",
        "4/6/24 8:0:0",
        "4/6/2024  8:0:0",
        "4/6/2024",
    ]
    boundary_times = ["1/1/0001 0:0:0", "31/12/9999 23:59:59", "31/12/1969 23:59:59"]

    def format_as_user_input(timestamp: datetime) -> str | None:
        unpadded = "{0.day}/{0.month}/{0.year} {0.hour}:{0.minute}:{0.second}".format(
            timestamp
        )
        text = rng.choice([unpadded, timestamp.strftime("%d/%m/%Y %H:%M:%S")])
        return _maybe_replace(rng, text, malformed_times + boundary_times, 0.15)

    requests = []
    for request_id in range(150):
        start = rng.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice([-100, -64, -5, 0, 1, 30])
        )
        end = start + timedelta(seconds=rng.choice([-5, 0, 1, 5, 32, 100, 4000, 90000]))
        choice = _maybe_replace(rng, rng.choice("123"), [None, " 1", "4", "exit"], 0.1)
        period_fields = {
            "start_text": format_as_user_input(start),
            "end_text": format_as_user_input(end),
        }
        requests.append({"request_id": request_id, "choice": choice} | period_fields)
    return requests
