"""Predict the next link a vehicle will take."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from roadtick.functions.clock import timestamp_literal
from roadtick.operators.fixes import with_adjacent_fixes
from roadtick.toolkit.joins import join_lookup
from roadtick.workspace import materialise


def predict_next_link(
    fixes: DataFrame, links: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on link transitions completed before ``train_before`` and predict the later ones.

    The prediction is the first available of: the most frequent next link for this link and
    destination, a direct road to the destination, and the most frequent next link for this link
    across all destinations.
    """
    adjacent_fixes_df = with_adjacent_fixes(
        fixes, previous=["destination"], following=["link", "time"]
    )
    transitions_df = materialise(
        adjacent_fixes_df.filter(col("next_link") != col("link")).select(
            "name",
            "time",
            "link",
            coalesce("destination", "previous_destination").alias("destination"),
            col("next_link").alias("actual_link"),
            "next_time",
        ),
        "route-examples",
    )
    train_df = transitions_df.filter(col("next_time") < timestamp_literal(train_before))

    direct_roads_df = (
        links.groupBy("from_node", "to_node")
        .agg(F.min("link"))
        .toDF("junction", "destination", "direct_road")
    )
    lookups = [
        (
            _get_most_frequent_links(train_df, ["link", "destination"], "habit"),
            ["link", "destination"],
        ),
        (links.select("link", col("to_node").alias("junction")), ["link"]),
        (direct_roads_df, ["junction", "destination"]),
        (_get_most_frequent_links(train_df, ["link"], "main_exit"), ["link"]),
    ]
    predictions_df = transitions_df.filter(
        col("time") >= timestamp_literal(train_before)
    )
    for lookup_df, join_keys in lookups:
        predictions_df = join_lookup(predictions_df, lookup_df, join_keys, "left")
    predicted_link = coalesce("habit", "direct_road", "main_exit")
    return predictions_df.select(
        "name", "time", "link", "actual_link", predicted_link.alias("predicted_link")
    )


def _get_most_frequent_links(
    transitions: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Return the most frequent next link per group, breaking ties by the smallest link id."""
    return (
        transitions.dropna(subset=group_cols)
        .groupBy(*group_cols, "actual_link")
        .count()
        .groupBy(*group_cols)
        .agg(
            min_by("actual_link", struct(-col("count"), "actual_link")).alias(
                output_col
            )
        )
    )
