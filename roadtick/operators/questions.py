"""Link rankings for the three questions: fewest vehicles, highest speed and longest distance.

Counts and speeds are compared per timestamp, not as totals. All exact ties are returned; null and
NaN metrics and links without rows are excluded. Each query first aggregates its input to one row
per link, so busy links cause no skew and the shuffle size is bounded by the road network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from roadtick.functions.clock import window_start
from roadtick.functions.readings import nan_to_null
from roadtick.operators.link_stats import link_stats
from roadtick.toolkit.ranking import filter_top_ranked, with_global_row_number

# Maps each question to the per-link metric column it ranks by.
METRICS = {"fewest": "vcount", "fastest": "vspeed", "longest": "distance"}


def stats_extreme_aggregates() -> list[Column]:
    """Return minimum count and maximum speed aggregates, which can also merge partial results."""
    return [
        F.min("vcount").alias("vcount"),
        F.max(nan_to_null("vspeed")).alias("vspeed"),
    ]


def position_extreme_aggregates(
    min_column: str = "position", max_column: str = "position"
) -> list[Column]:
    """Return minimum and maximum position aggregates, cast to double."""
    return [
        F.min(nan_to_null(min_column)).alias("min_position"),
        F.max(nan_to_null(max_column)).alias("max_position"),
    ]


def merged_extreme_aggregates() -> list[Column]:
    """Return aggregates that merge pre-aggregated count, speed and position extremes."""
    return stats_extreme_aggregates() + position_extreme_aggregates(
        "min_position", "max_position"
    )


def with_distance(extents: DataFrame) -> DataFrame:
    """Add ``distance``, the difference between a link's maximum and minimum position."""
    distance = col("max_position") - col("min_position")
    return extents.withColumn("distance", nan_to_null(distance))


def compute_link_extremes(stats: DataFrame) -> DataFrame:
    """Compute the minimum ``vcount`` and maximum ``vspeed`` per link."""
    return stats.groupBy("link").agg(*stats_extreme_aggregates())


def compute_link_extents(positions: DataFrame) -> DataFrame:
    """Compute the minimum and maximum position per link across all vehicles."""
    return positions.groupBy("link").agg(*position_extreme_aggregates())


def compute_link_distances(positions: DataFrame) -> DataFrame:
    """Compute the range of positions per link; a single observation gives a distance of 0."""
    min_position, max_position = position_extreme_aggregates()
    return positions.groupBy("link").agg(
        nan_to_null(max_position - min_position).alias("distance")
    )


def find_fewest_vehicle_links(stats: DataFrame) -> DataFrame:
    """Return the links with the lowest ``vcount`` at any timestamp."""
    return filter_top_ranked(
        compute_link_extremes(stats).select("link", "vcount"), "vcount", F.min
    )


def fastest_links(stats: DataFrame) -> DataFrame:
    """Return the links with the highest ``vspeed`` at any timestamp."""
    return filter_top_ranked(
        compute_link_extremes(stats).select("link", "vspeed"), "vspeed", F.max
    )


def find_longest_routes(positions: DataFrame) -> DataFrame:
    """Return the links with the largest range of observed positions."""
    return filter_top_ranked(compute_link_distances(positions), "distance", F.max)


def rank_links_by_distance(positions: DataFrame) -> DataFrame:
    """Return each link's extents and rank (``place``), by descending distance and then name."""
    distances = with_distance(compute_link_extents(positions))
    ranked = with_global_row_number(
        distances, desc_nulls_last("distance"), asc_nulls_last("link")
    )
    return ranked.orderBy("place")


def select_top_candidates(
    candidates: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top-ranked ``(question, link, metric)`` rows per group and question."""
    score = when(col("question") == "fewest", -col("metric")).otherwise(col("metric"))
    scored = candidates.withColumn("_score", score)
    return filter_top_ranked(scored, "_score", F.max, [*group_keys, "question"]).drop(
        "_score"
    )


def unpivot_to_candidates(
    link_metrics: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the available metric columns into ``(question, link, metric)`` rows."""
    metric_structs = [
        struct(
            lit(question).alias("question"), col(metric).cast("double").alias("metric")
        )
        for question, metric in METRICS.items()
        if metric in link_metrics.columns
    ]
    candidates = link_metrics.select(
        *group_keys, "link", inline(array(*metric_structs))
    )
    return candidates.select(*group_keys, "question", "link", "metric")


def answer_all_questions(stats: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the top-ranked links for all three questions as ``(question, link, metric)`` rows."""
    stats_candidates = unpivot_to_candidates(compute_link_extremes(stats))
    return select_top_candidates(
        stats_candidates.unionByName(
            unpivot_to_candidates(compute_link_distances(positions))
        )
    )


def summarise_by_time_and_link(events: DataFrame) -> DataFrame:
    """Compute the statistics and position extremes that the questions need, per time and link."""
    return link_stats(events.filter(isnotnull("time")), *position_extreme_aggregates())


def answer_questions_per_window(
    summaries: DataFrame, window_seconds: int, window_column: str
) -> DataFrame:
    """Answer all three questions per tumbling window, with its start in ``window_column``."""
    per_link = summaries.groupBy(
        window_start("time", window_seconds).alias(window_column), "link"
    ).agg(*merged_extreme_aggregates())
    return select_top_candidates(
        unpivot_to_candidates(with_distance(per_link), [window_column]), [window_column]
    )
