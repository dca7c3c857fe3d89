"""Lag, lead and sessionization per key (e.g. vehicle or road) without a window over a whole key.

Rows are partitioned by key and clock hour, and each partition is sorted independently. Dependencies
on adjacent hours are resolved with a few boundary rows. However skewed a key is, a task only sees
one hour of its rows, or two summary rows per hour.

All functions require a non-null ``time`` column that is unique within a key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from roadtick.functions.clock import HOUR, add_seconds, seconds_between, window_index

# The output of ``with_lag_lead`` is partitioned by the key and this column.
HOUR_NUMBER = "_hour_number"


class Measure(NamedTuple):
    """A per-row expression and an aggregate function that can also merge its partial results."""

    combine: Callable[[Column], Column]
    value: Column


def total(value: Column) -> Measure:
    """Return a measure that sums ``value``."""
    return Measure(F.sum, value)


def count_if(condition: Column | bool = True) -> Measure:
    """Return a measure that counts the rows matching ``condition``."""
    return Measure(F.sum, when(lit(condition), 1).otherwise(0))


def lowest(value: Column) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(F.min, value)


def highest(value: Column) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(F.max, value)


def earliest(value: Column) -> Measure:
    """Return a measure for the earliest non-null value, as a ``(time, value)`` struct."""
    return Measure(F.min, when(value.isNotNull(), struct("time", value.alias("value"))))


def collect_in_time_order(value: Column) -> Measure:
    """Return a measure for all non-null values, as a sorted array of ``(time, value)`` structs."""
    return Measure(
        lambda arrays: sort_array(flatten(collect_list(arrays))),
        when(value.isNotNull(), array(struct("time", value.alias("value")))),
    )


def with_lag_lead(
    rows: DataFrame,
    key: str,
    max_gap_seconds: int,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` (lag) and ``next_<column>`` (lead) columns per key, in time order.

    Each requested direction also includes ``time``. The new columns are null if the adjacent row is
    more than ``max_gap_seconds`` away. Rows within that distance of an hour boundary are
    temporarily replicated into the adjacent hour's partition.
    """
    first_hour = window_index(
        add_seconds("time", -max_gap_seconds if following else 0), HOUR
    )
    last_hour = window_index(
        add_seconds("time", max_gap_seconds if previous else 0), HOUR
    )
    window = Window.partitionBy(key, HOUR_NUMBER).orderBy("time")

    shifted, masked = {}, {}
    for prefix, shift, columns in (
        ("previous", lag, previous),
        ("next", lead, following),
    ):
        if columns:
            shifted |= {
                f"{prefix}_{name}": shift(name).over(window)
                for name in ("time", *columns)
            }
            within_gap = (
                F.abs(seconds_between(f"{prefix}_time", "time")) <= max_gap_seconds
            )
            masked |= {
                n: when(within_gap, col(n)) for n in shifted if n.startswith(prefix)
            }

    return (
        rows.withColumn(HOUR_NUMBER, explode(sequence(first_hour, last_hour)))
        .withColumns(shifted)
        .filter(col(HOUR_NUMBER) == window_index("time", HOUR))
        .withColumns(masked)
    )


def aggregate_sessions(
    rows: DataFrame, key: str, opens: Column, **measures: Measure
) -> DataFrame:
    """Sessionize each key's rows and return ``key``, ``start_time`` and the measures per session.

    A new session starts at every row where ``opens`` is true; it must be true for each key's first
    row. Input from ``with_lag_lead`` is already partitioned and is not shuffled again.
    """
    if HOUR_NUMBER not in rows.columns:
        rows = rows.withColumn(HOUR_NUMBER, window_index("time", HOUR))
    hour_window = Window.partitionBy(key, HOUR_NUMBER)
    frame = (Window.unboundedPreceding, Window.currentRow)

    # A segment is the part of a session within one hour. Its start is null if the session began in
    # an earlier hour.
    start = F.max(when(opens, col("time"))).over(
        hour_window.orderBy("time").rowsBetween(*frame)
    )
    segments = (
        rows.withColumn("_start", start)
        .groupBy(key, HOUR_NUMBER, "_start")
        .agg(
            *(combine(value).alias(name) for name, (combine, value) in measures.items())
        )
    )

    # A segment that starts a session and has a successor in the same hour is a complete session,
    # so it gets its own window partition and is not merged.
    has_successor = lead("_start").over(hour_window.orderBy("_start")).isNotNull()
    cross_hour_window = Window.partitionBy(key, "_whole").orderBy(HOUR_NUMBER, "_start")
    return (
        segments.withColumn("_whole", when(has_successor, col("_start")))
        .withColumn(
            "start_time", F.max("_start").over(cross_hour_window.rowsBetween(*frame))
        )
        .groupBy(key, "_whole", "start_time")
        .agg(
            *(combine(col(name)).alias(name) for name, (combine, _) in measures.items())
        )
        .drop("_whole")
    )
