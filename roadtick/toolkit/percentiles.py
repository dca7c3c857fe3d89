"""Exact percentiles of groups that are too large for one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log2, when

from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_running_aggregate
from roadtick.workspace import materialise

_BANDS_PER_DOUBLING = 4


def build_cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return one row per group and distinct value of ``column``, with cumulative counts.

    Values must be finite and non-negative. ``frequency`` is the value's count, ``below`` is the
    count of smaller values in the group, and ``group_size`` is the group's total count. Spark's
    built-in ``percentile`` collects all of a group's distinct values in one hash map; here each
    task only sorts a narrow bucket of them.
    """
    counts = df.groupBy(*group_by, column).agg(count("*").alias("frequency"))
    # The logarithm of zero is null, which sorts first.
    bucket = floor(log2(column) * _BANDS_PER_DOUBLING)
    ranked = with_running_aggregate(
        counts, "sum", "frequency", group_by, order=column, block=bucket
    )
    renames = {"frequency_before": "below", "frequency_overall": "group_size"}
    return ranked.withColumnsRenamed(renames).fillna({"below": 0})


def percentile_columns(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build linearly interpolated percentile aggregates over a cumulative histogram."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, col(column).cast("double")))

    aggregates = []
    for name, quantile in quantiles.items():
        rank = (col("group_size") - 1) * quantile
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        aggregates.append(
            (lower + (upper - lower) * F.max(rank - floor(rank))).alias(name)
        )
    return aggregates


def with_median(
    df: DataFrame, group_by: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Add the exact per-group median of ``column`` as a new column named ``alias``."""
    grouped = build_cumulative_histogram(df, group_by, column).groupBy(*group_by)
    medians = materialise(
        grouped.agg(*percentile_columns(column, {alias: 0.5})), "medians"
    )
    return join_lookup(df, medians, group_by)
