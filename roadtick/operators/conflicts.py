"""Detect rear-end collision risk between vehicles and their leaders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lead, struct, try_divide

_STRETCH_METRES = 1000
_STRETCH_KEYS = ["time", "link", "stretch"]


def with_leader(fixes: DataFrame) -> DataFrame:
    """Add ``leader``: position, name and speed of the next fix on the link at the same timestamp.

    Fixes are ordered by position and then name. Long links are partitioned into 1 km stretches for
    sorting. Only the first fix of each later stretch is joined to the preceding non-empty stretch.
    """
    fix_struct = struct("position", "name", "speed")
    stretch_window = Window.partitionBy(*_STRETCH_KEYS).orderBy("position", "name")
    fixes = fixes.withColumn("stretch", floor(col("position") / _STRETCH_METRES))

    previous_stretch = lag("stretch", default=0).over(
        Window.partitionBy("time", "link").orderBy("stretch")
    )
    first_fixes = (
        fixes.filter(col("stretch") > 0)
        .groupBy(*_STRETCH_KEYS)
        .agg(F.min(fix_struct).alias("beyond"))
    )
    return (
        fixes.withColumn("leader", lead(fix_struct).over(stretch_window))
        .join(
            first_fixes.withColumn("stretch", previous_stretch), _STRETCH_KEYS, "left"
        )
        .withColumn("leader", coalesce("leader", "beyond"))
        .drop("stretch", "beyond")
    )


def closing_conflicts(fixes: DataFrame, within_seconds: float = 3.0) -> DataFrame:
    """Return fixes whose time to collision, at constant speeds, is under ``within_seconds``."""
    gap = col("leader.position").cast("double") - col("position")
    closing_speed = col("speed").cast("double") - col("leader.speed")
    pairs = with_leader(fixes).select(
        "name",
        "time",
        "link",
        col("leader.name").alias("leader"),
        gap.alias("gap"),
        closing_speed.alias("closing_speed"),
        try_divide(gap, closing_speed).alias("seconds_to_reach"),
    )
    is_closing = (col("gap") > 0) & (col("closing_speed") > 0)
    return pairs.filter(is_closing & (col("seconds_to_reach") < within_seconds))
