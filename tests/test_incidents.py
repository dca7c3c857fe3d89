"""Tests that incidents are distinguished from ordinary queues on a synthetic A > B > C network."""

from datetime import timedelta

import pytest

from roadtick.functions.clock import HOUR
from roadtick.models.incidents import detect_incidents
from roadtick.operators.fixes import select_fixes
from roadtick.plans import learning
from tests.building import NAN, at, event, create_df, history, road
from tests.comparing import assert_same_rows, collect_rows


def standing(
    vehicle_id: int, link: str, position: float, start: int, end: int, spacing=-1.0
):
    seconds = range(start, end + 1, 5)
    return [
        event(vehicle_id, second, link, position, 0.0, spacing=spacing)
        for second in seconds
    ]


@pytest.fixture
def incidents_in(spark):
    links_df = create_df(
        spark, "road_links", [road("A", "B", signal_group=0), road("B", "C")]
    )
    nodes = [
        ("A", 0.0, 0.0, None),
        ("B", 500.0, 0.0, [40, 40]),
        ("C", 500.0, 500.0, None),
    ]

    def run_detection(events):
        fixes_df = select_fixes(history(spark, events))
        return detect_incidents(
            fixes_df, links_df, create_df(spark, "road_nodes", nodes)
        )

    return run_detection


def test_single_stopped_vehicle_is_classified_as_breakdown(incidents_in):
    events = standing(1, "BC", 250.0, HOUR - 30, HOUR + 30)
    events[0]["position"], events[4]["speed"], events[5]["spacing"] = 7.0, NAN, None
    expected = ("BC", 250.0, 500.0, 250.0, at(HOUR - 30), at(HOUR + 30), "breakdown", 1)
    assert_same_rows(incidents_in(events + events), [expected])


def test_queue_behind_stopped_vehicle_is_merged_into_same_incident(incidents_in):
    queue_events = standing(1, "AB", 300.0, 0, 120) + standing(
        2, "AB", 275.0, 20, 130, spacing=25.0
    )
    later_events = standing(3, "AB", 100.0, 600, 700)
    assert_same_rows(
        incidents_in(queue_events + later_events),
        [
            ("AB", 300.0, 300.0, 0.0, at(0), at(130), "blocked_road", 2),
            ("AB", 100.0, 100.0, 0.0, at(600), at(700), "breakdown", 1),
        ],
    )


def test_ignores_long_stop_at_red_light(incidents_in):
    assert incidents_in(standing(1, "AB", 500.0, 0, 75)).isEmpty()


def test_ignores_congestion_without_stopped_lead_vehicle(incidents_in):
    assert incidents_in(standing(1, "AB", 100.0, 0, 200, spacing=25.0)).isEmpty()


def test_queue_spillback_is_reported_only_on_blocked_link(incidents_in):
    blocked_events = standing(1, "BC", 30.0, 0, 200) + standing(
        2, "BC", 5.0, 10, 205, spacing=25.0
    )
    upstream_events = standing(3, "AB", 500.0, 70, 210)
    assert collect_rows(
        incidents_in(blocked_events + upstream_events).select("link", "vehicles")
    ) == [("BC", 2)]


def test_sample_data_has_plausible_incident_count_and_durations(spark, sample_dir):
    incidents_df = learning.detect_incidents(spark, sample_dir)
    incidents = collect_rows(incidents_df.select("start_time", "end_time"))
    assert 5 <= len(incidents) <= 50
    assert all(end - start >= timedelta(seconds=60) for start, end in incidents)
