"""Test that signal cycles are detected from crossing times without false positives."""

import random

import pytest

from roadtick.models.signal_timing import estimate_cycles
from roadtick.operators.fixes import select_fixes
from roadtick.plans import learning
from tests.building import NAN, event, create_df, history, road
from tests.comparing import collect_rows

TICKS = range(0, 7200, 5)


def crossings(count: int, is_green) -> list[int]:
    return random.Random(count).choices(
        [tick for tick in TICKS if is_green(tick)], k=count
    )


def generate_rush_hour_platoons() -> list[int]:
    rng = random.Random(3)
    leader_times = [5 * round(rng.gauss(900, 200) / 5) for _ in range(60)]
    return [leader_time + 5 * i for leader_time in leader_times for i in range(6)]


# Signal node -> (timing plan, crossing times, expected cycle length).
SIGNALS = {
    "off plan": ([30, None, 30], crossings(150, lambda t: t % 90 < 30), 90),
    "odd": ([36, 36], crossings(400, lambda t: t % 72 < 36), 72),
    "slightly off": ([35, 35], crossings(400, lambda t: t % 72 < 36), 72),
    "long": ([70, 70], crossings(400, lambda t: t % 140 < 70), 140),
    "unplanned": (None, crossings(400, lambda t: t % 150 < 75), 150),
    "very long": ([30, 30], crossings(400, lambda t: t % 413 < 200), 413),
    "short green": (None, crossings(400, lambda t: t % 120 < 10), 120),
    "twice the plan": ([30, 30], crossings(400, lambda t: t % 120 < 20), 120),
    "half the plan": ([40, 40], crossings(401, lambda t: t % 40 < 20), 40),
    "two greens": (None, crossings(400, lambda t: t % 60 in (0, 5, 10, 35)), 60),
    "random": ([30, 30], crossings(400, lambda t: True), None),
    "platoons": ([30, 30], generate_rush_hour_platoons(), None),
    "quiet": ([30, 30], [100, 160], None),
    "unused": ([30, 30], [], None),
}


@pytest.fixture(scope="module")
def estimates(spark) -> dict[str, list]:
    events, links = [event(None), event(second=None), event(speed=NAN)], []
    for node, (_, crossing_times, _) in SIGNALS.items():
        links += [road("A", node, signal_group=0), road(node, "C")]
        for name, second in enumerate(crossing_times, start=len(events)):
            events += [
                event(name, second - 5, f"A{node}"),
                event(name, second, f"{node}C"),
            ] * 2
    nodes = create_df(
        spark, "road_nodes", [(node, 0.0, 0.0, SIGNALS[node][0]) for node in SIGNALS]
    )
    fixes, links = select_fixes(history(spark, events)), create_df(
        spark, "road_links", links
    )
    return {
        node: estimate
        for node, *estimate in collect_rows(estimate_cycles(fixes, links, nodes))
    }


@pytest.mark.parametrize("node", SIGNALS)
def test_estimates_cycle_length_from_crossing_times(estimates, node):
    plan, crossing_times, expected_cycle = SIGNALS[node]
    *actual, strength = estimates[node]
    # Cycles over 200 seconds repeat too few times per hour to be estimated to the exact second.
    approx_cycle = expected_cycle and pytest.approx(expected_cycle, rel=0.005)
    assert actual == [
        len(crossing_times),
        plan and sum(filter(None, plan)),
        approx_cycle,
    ]
    assert 0.15 < strength <= 1 if expected_cycle else strength is None


def test_observed_cycles_match_planned_cycles_on_sample_data(spark, sample_dir):
    signals = learning.estimate_signal_cycles(spark, sample_dir)
    cycles = collect_rows(signals.select("planned_cycle", "observed_cycle").dropna())
    assert len(cycles) >= 5
    assert all(planned == observed for planned, observed in cycles)
