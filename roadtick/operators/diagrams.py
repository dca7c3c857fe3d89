"""Bin fixes in space and time for diagrams and map animations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    struct,
)

from roadtick.functions.clock import MINUTE, window_start
from roadtick.functions.readings import (
    is_finite,
    is_positive,
    is_stationary,
    fraction_where,
)
from roadtick.toolkit.joins import join_lookup
from roadtick.workspace import materialise


def _cell_aggregates() -> list[Column]:
    return [
        count("*").alias("fixes"),
        count_distinct("name").alias("vehicles"),
        avg("speed").alias("mean_speed"),
    ]


def time_space_speeds(fixes: DataFrame, stretch_metres: float = 50.0) -> DataFrame:
    """Aggregate traffic by link, stretch and minute to show where queues form."""
    position = col("position").cast("double")
    return fixes.groupBy(
        "link",
        (position - position % stretch_metres).alias("stretch_start"),
        window_start("time", MINUTE).alias("minute_start"),
    ).agg(*_cell_aggregates(), fraction_where(is_stationary()).alias("standing_share"))


def map_frames(
    fixes: DataFrame, links: DataFrame, nodes: DataFrame, cell_metres: float = 250.0
) -> DataFrame:
    """Aggregate traffic by minute and square grid cell."""
    # Materialise because Spark greatly overestimates join output sizes and would shuffle all fixes.
    segments = materialise(map_segments(links, nodes), "map-segments")
    # Round to millimetres so floating-point error cannot move a point across a cell boundary.
    cell_cols = [
        floor(F.round(axis, 3) / cell_metres).alias(f"cell_{axis}")
        for axis in ("x", "y")
    ]
    return (
        with_map_position(fixes, segments)
        .groupBy(window_start("time", MINUTE).alias("minute_start"), *cell_cols)
        .agg(*_cell_aggregates())
    )


def map_segments(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a line segment for each link with a positive length and finite endpoints."""
    points = nodes.filter(is_finite("x") & is_finite("y")).select(
        "node", struct("x", "y")
    )
    segments = links.filter(is_positive("length_m"))
    for end in ("from", "to"):
        segments = join_lookup(
            segments, points.toDF(f"{end}_node", f"{end}_point"), f"{end}_node"
        )
    return segments.select("link", "length_m", "from_point", "to_point")


def with_map_position(
    df: DataFrame, segments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``x`` and ``y`` coordinates interpolated from each row's ``position`` on its ``link``.

    Rows whose link has no segment are dropped, or get null coordinates with ``how="left"``.
    """

    def interpolate(axis: str) -> Column:
        start = col("from_point")[axis]
        end = col("to_point")[axis]
        return start + least(lit(1.0), col("position") / col("length_m")) * (
            end - start
        )

    joined = join_lookup(df, segments, "link", how)
    return joined.select(
        *df.columns, interpolate("x").alias("x"), interpolate("y").alias("y")
    )
