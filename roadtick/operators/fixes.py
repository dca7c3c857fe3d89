"""Extract fixes: valid position events, deduplicated by vehicle and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from roadtick.functions.readings import all_not_null, is_valid_reading
from roadtick.toolkit.sequences import with_lag_lead

# Session timeout: a longer gap between a vehicle's fixes ends its trip.
MAX_GAP_SECONDS = 60


def has_valid_location() -> Column:
    """Return whether an event has a vehicle name, a time, a link and a valid position."""
    return all_not_null("name", "time", "link") & is_valid_reading("position")


def is_valid_fix() -> Column:
    """Return whether an event has a valid location and speed."""
    return has_valid_location() & is_valid_reading("speed")


def deduplicate_by_vehicle_time(history: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``record_id`` for each vehicle and time.

    Spark applies the rank filter both before and after the shuffle, so a heavily duplicated key
    does not overload a single task.
    """
    dedup_window = Window.partitionBy("name", "time").orderBy("record_id")
    ranked = history.withColumn("_copy", row_number().over(dedup_window))
    return ranked.filter(col("_copy") == 1).drop("_copy")


def select_fixes(history: DataFrame) -> DataFrame:
    """Return the valid, deduplicated fixes from the stored history."""
    return deduplicate_by_vehicle_time(history.filter(is_valid_fix()))


def with_adjacent_fixes(
    fixes: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_`` and ``next_`` columns within each trip, null at trip boundaries."""
    return with_lag_lead(fixes, "name", MAX_GAP_SECONDS, previous, following)
