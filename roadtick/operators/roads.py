"""Filters, joins and aggregations for road links and their traffic statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from roadtick.functions.clock import MINUTE, window_start
from roadtick.functions.readings import (
    all_not_null,
    is_positive,
    is_valid_reading,
    weighted_mean_speed,
)
from roadtick.toolkit.joins import join_lookup


def select_valid_roads(links: DataFrame) -> DataFrame:
    """Return links with a valid length and free-flow speed, clamping ``lanes`` to at least 1."""
    roads = links.filter(is_positive("length_m") & is_positive("free_flow_speed"))
    return roads.withColumn("lanes", greatest("lanes", lit(1)))


def select_valid_stats(stats: DataFrame) -> DataFrame:
    """Return statistics rows with a time, a link, at least one vehicle and a valid speed."""
    return stats.filter(
        all_not_null("time", "link") & (col("vcount") > 0) & is_valid_reading("vspeed")
    )


def join_roads(
    df: DataFrame, links: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the valid roads on ``link``, adding the given road columns.

    Pass ``how="left"`` to keep unmatched rows.
    """
    return join_lookup(
        df, select_valid_roads(links).select("link", *columns), "link", how
    )


def minute_speeds(stats: DataFrame) -> DataFrame:
    """Compute each link's weighted ``mean_speed`` for every minute with traffic."""
    return (
        select_valid_stats(stats)
        .groupBy("link", window_start("time", MINUTE).alias("minute_start"))
        .agg(weighted_mean_speed().alias("mean_speed"))
    )
