"""Edge-case tests for link statistics and the three period queries."""

from roadtick.operators import questions, requests
from roadtick.operators.link_stats import link_stats
from roadtick.schemas import EVENT, LINK_STATS
from tests.building import INF, NAN, START, event, create_df
from tests.comparing import assert_same_rows, collect_rows


def test_link_stats_count_duplicates_and_use_null_id_events_only_for_speed(spark):
    events = [event(), event(), event(None, link="BC"), event(link=None, speed=NAN)]
    assert_same_rows(
        link_stats(create_df(spark, EVENT, events)),
        [(START, "AB", 2, 10.0), (START, "BC", 0, 10.0), (START, None, 1, NAN)],
    )


def test_fastest_links_exclude_null_nan_and_nearly_tied_speeds(spark):
    speeds = {"nan": NAN, "null": None, "close": 20.0 - 1e-13, None: 20.0}
    stats_df = create_df(
        spark, LINK_STATS, [(START, link, 1, speed) for link, speed in speeds.items()]
    )
    assert collect_rows(questions.fastest_links(stats_df)) == [(None, 20.0)]


def test_positions_are_subtracted_in_double_precision(spark):
    events_df = create_df(spark, EVENT, [event(position=0.1), event(position=499.9)])
    assert collect_rows(questions.find_longest_routes(events_df)) == [
        ("AB", 499.79999389499426)
    ]


def test_links_are_ranked_by_distance_then_name_with_nulls_last(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    positions = {
        "wide": [-1.0, 9.0],
        "B": [3.0],
        "a": [NAN, 5.0],
        None: [1.0],
        "A": [INF],
        "Z": [None],
    }
    events = [
        event(link=link, position=position)
        for link in positions
        for position in positions[link]
    ]
    ranked = collect_rows(
        questions.rank_links_by_distance(create_df(spark, EVENT, events[::-1]))
    )
    assert [(row[-1], row[0]) for row in ranked] == list(enumerate(positions, 1))


def test_requests_get_first_matching_status(spark):
    now, later = "1/6/2024 10:0:0", "1/6/2024 10:0:1"
    request_rows = [
        (1, "now", now, "9"),
        (2, now, now, " 1"),
        (3, later, now, "1"),
        (4, now, now, "3"),
    ]
    events_df = create_df(spark, EVENT, [event(link="AB"), event(link=None)])
    requests_df = create_df(spark, "period_requests", request_rows)
    assert_same_rows(
        requests.answer_requests(requests_df, link_stats(events_df), events_df),
        [
            (1, "bad_period", None, None),
            (2, "bad_choice", None, None),
            (3, "no_data", None, None),
            (4, "answered", "AB", 0.0),
            (4, "answered", None, 0.0),
        ],
    )
