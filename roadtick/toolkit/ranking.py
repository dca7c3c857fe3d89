"""Ranking, row numbering and running aggregates without sorting a full table or key in one task."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from roadtick.toolkit.joins import join_lookup
from roadtick.workspace import materialise

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33

# Maps each name to its aggregate function and a binary function that merges two partial results.
_RUNNING_AGGREGATES = {"sum": (F.sum, operator.add), "max": (F.max, greatest)}


def filter_top_ranked(
    df: DataFrame,
    metric: str,
    agg_func: Callable[[str], Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return all rows whose ``metric`` equals their group's ``agg_func`` (``F.min`` or ``F.max``).

    Null metrics are excluded. Unlike a filter on ``rank()``, this does not move all tied rows to
    one task, which matters because most rows may be tied.
    """
    df = df.filter(isnotnull(metric))
    top_values = df.groupBy(*per).agg(agg_func(metric).alias(metric))
    if per:
        return join_lookup(df, top_values, [*per, metric], "left_semi")
    return df.filter(col(metric) == top_values.scalar())


def with_share(
    df: DataFrame, column: str, per: Sequence[str], among: DataFrame
) -> DataFrame:
    """Add ``share``: each row's ``column`` as a fraction of its group's total in ``among``."""
    totals = among.groupBy(*per).agg(F.sum(column).alias("_total"))
    with_total = join_lookup(df, totals, per)
    return with_total.withColumn("share", col(column) / col("_total")).drop("_total")


def with_global_row_number(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based global row number as the ``place`` column.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition
    row counts are collected to the driver, to compute each partition's offset.
    """
    numbered = materialise(
        df.orderBy(*order).withColumn("place", monotonically_increasing_id()), "places"
    )
    partition_id = shiftright("place", _ROW_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())

    offsets, row_count = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(row_count + 1 - (index << _ROW_BITS))
        row_count += partition_sizes.get(index, 0)
    offset = get(lit(offsets), partition_id.cast("int"))
    return numbered.withColumn("place", col("place") + offset)


def with_running_aggregate(
    df: DataFrame,
    agg_name: str,
    column: str,
    per: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add the ``sum`` or ``max`` of ``column`` over the group's preceding rows and the whole group.

    The new columns are ``<column>_before`` and ``<column>_overall``; they are null if there are no
    values to aggregate. ``block`` sub-partitions each group and must be non-decreasing in
    ``order``. Each block is scanned independently and then merged with the aggregate of the
    preceding blocks. ``df`` is read twice.
    """
    agg_func, merge_func = _RUNNING_AGGREGATES[agg_name]
    before_col = f"{column}_before"
    overall_col = f"{column}_overall"
    preceding = (Window.unboundedPreceding, -1)
    df = df.withColumn("_block", block)

    group_window = Window.partitionBy(*per)
    block_agg = agg_func(agg_func(column))
    block_summaries = df.groupBy(*per, "_block").agg(
        block_agg.over(group_window.orderBy("_block").rowsBetween(*preceding)).alias(
            "_carried"
        ),
        block_agg.over(group_window).alias(overall_col),
    )
    block_window = (
        Window.partitionBy(*per, "_block").orderBy(order).rowsBetween(*preceding)
    )
    partials = df.withColumn(before_col, agg_func(column).over(block_window))

    merged = coalesce(
        merge_func(col("_carried"), col(before_col)), "_carried", before_col
    )
    joined = join_lookup(partials, block_summaries, [*per, "_block"])
    return joined.withColumn(before_col, merged).drop("_block", "_carried")
