"""Queries over time periods.

Bounds are inclusive, day-first strings such as ``4/6/2024 8:15:30``. A malformed
bound raises ``ValueError``, and a period that ends before it starts is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtick.functions.clock import FIVE_MINUTES, Period
from roadtick.functions.readings import nan_to_null
from roadtick.operators import link_traffic, questions, requests
from roadtick.plans.defaults import PERIOD_END, PERIOD_START
from roadtick.sources.stores import TrafficStore
from roadtick.sources.tables import read_table, read_tables

_REQUESTS_AND_STORES = ("period_requests", "stored_link_stats", "raw_positions")


def stats_in_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the stored link statistics within a period."""
    stats = read_table(spark, data_dir, "stored_link_stats")
    return stats.filter(Period.parse(start, end).contains())


def positions_in_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the stored position events within a period."""
    history = read_table(spark, data_dir, "raw_positions")
    return history.filter(Period.parse(start, end).contains()).drop("stored_at")


def fewest_vehicle_links(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Find the links with the lowest vehicle count at any timestamp in a period."""
    return questions.find_fewest_vehicle_links(
        stats_in_period(spark, data_dir, start, end)
    )


def fastest_links(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Find the links with the highest mean speed at any timestamp in a period."""
    return questions.fastest_links(stats_in_period(spark, data_dir, start, end))


def longest_routes(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Find the links with the largest range of observed positions in a period."""
    return questions.find_longest_routes(
        positions_in_period(spark, data_dir, start, end)
    )


def links_by_distance(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Rank all links in a period by their range of observed positions."""
    return questions.rank_links_by_distance(
        positions_in_period(spark, data_dir, start, end)
    )


def link_records(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Compute each link's minimum vehicle count and maximum mean speed in a period."""
    return questions.compute_link_extremes(stats_in_period(spark, data_dir, start, end))


def link_extents(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Compute each link's minimum and maximum position in a period."""
    return questions.compute_link_extents(
        positions_in_period(spark, data_dir, start, end)
    )


def link_distances(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Compute each link's range of observed positions (max minus min) in a period."""
    return questions.compute_link_distances(
        positions_in_period(spark, data_dir, start, end)
    )


def min_vcount(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the minimum vehicle count in a period, or no rows if there is none."""
    stats = stats_in_period(spark, data_dir, start, end)
    return stats.agg(F.min("vcount").alias("vcount")).dropna()


def max_vspeed(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the maximum mean speed in a period, or no rows if there is none."""
    stats = stats_in_period(spark, data_dir, start, end)
    return stats.agg(F.max(nan_to_null("vspeed")).alias("vspeed")).dropna()


def max_distance(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the largest position range on any link in a period, or no rows if there is none."""
    distances = link_distances(spark, data_dir, start, end)
    return distances.agg(F.max("distance").alias("distance")).dropna()


def empty_links_in_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Find the links with no traffic in a period, which are absent from its statistics."""
    links, stats = read_tables(spark, data_dir, "road_links", "stored_link_stats")
    return link_traffic.find_empty_links(links, stats, Period.parse(start, end))


def request_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's bounds into timestamps; malformed bounds become null."""
    return requests.parse_requests(read_table(spark, data_dir, "period_requests")).drop(
        "question"
    )


def answer_period_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate all user-entered requests and answer each from the table its question needs.

    If ``store`` (the output folder of an ingest job) is given, query its two tables instead.
    """
    if store is None:
        return requests.answer_requests(
            *read_tables(spark, data_dir, *_REQUESTS_AND_STORES)
        )
    requests_df = read_table(spark, data_dir, "period_requests")
    source = TrafficStore.at(spark, store)
    return requests.answer_requests(
        requests_df, source.stats.read(), source.history.read()
    )


def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's bounds, row counts, min vehicle count, and max speed and distance."""
    return requests.compute_period_extremes(
        *read_tables(spark, data_dir, *_REQUESTS_AND_STORES)
    )


def vehicle_positions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active vehicle's position as of the end of each requested period."""
    return requests.get_positions_as_of(
        *read_tables(spark, data_dir, "period_requests", "raw_positions")
    )


def windowed_period_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked links for the three questions per five-minute window of history."""
    summaries = questions.summarise_by_time_and_link(
        read_table(spark, data_dir, "raw_positions")
    )
    return questions.answer_questions_per_window(
        summaries, FIVE_MINUTES, "window_start"
    )
